"""Jobs that write tables: the three load jobs, the refresh job that orchestrates them, merges and exports."""
