"""Reports on participants, employers, salaries and employment history."""
