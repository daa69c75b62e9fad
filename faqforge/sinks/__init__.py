"""Publishing datasets: table snapshots and CSV exports."""
