-- The names of the accepted files.
SELECT DISTINCT file_name FROM $checked_files WHERE first_bad_line IS NULL
