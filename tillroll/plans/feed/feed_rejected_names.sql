SELECT file_name, reason
FROM checked_names
WHERE reason IS NOT NULL
