"""Jobs and reports: each takes the session and the table folder and returns a DataFrame."""
