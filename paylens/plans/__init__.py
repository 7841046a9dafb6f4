"""Multi-step jobs that maintain tables: loads, appends, quality runs and the
nightly and dashboard refreshes."""
