SELECT nullif(COLUMNS(*), '') AS "\0" FROM admissions_raw
