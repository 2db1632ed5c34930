"""Warehouse reports on teams, players, matches and load runs.

Match reports take ``league.valid_matches`` or ``plans.star.matches``, and player rankings take
``league.valid_players`` or ``plans.star.read_player_facts``, so they run on both the source tables
and the star schema. In reports that sort rows, ``hot_keys`` identifies the skewed groups that are
too large for one task; it comes from ``league.hot_competitions`` or ``league.hot_teams``.
"""
