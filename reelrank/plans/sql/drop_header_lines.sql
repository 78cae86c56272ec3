-- Lines that differ from their file's first line, compared exactly.
SELECT l.file_name, l.line_number, l.line
FROM rating_files l LEFT JOIN (SELECT file_name, line AS header FROM rating_files WHERE line_number = 1) h
  USING (file_name)
WHERE h.header IS NULL OR l.line <> h.header
