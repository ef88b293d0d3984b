"""Column expressions shared by the jobs: exact money arithmetic, bucket labels, calendar parts."""
