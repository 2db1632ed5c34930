"""Incremental jobs that process all new data since their last run, publish it, and stop.

Results are independent of arrival order, batch boundaries and restarts. Late data is never
dropped, so none of the jobs uses a watermark.
"""
