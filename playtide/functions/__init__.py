"""Column expressions shared by all jobs, independent of the session time zone and ANSI mode."""
