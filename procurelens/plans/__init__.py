"""The curated-table jobs and the supplier scorecard, as DataFrame functions."""
