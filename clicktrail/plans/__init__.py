"""End-to-end jobs that read tables from a data folder and run one analysis."""
