"""The vendor finance and supply jobs, from raw feeds to gold summaries."""
