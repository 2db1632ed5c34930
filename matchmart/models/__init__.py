"""Ratings, predictions, profiles and identities learned from matches and player rows."""
