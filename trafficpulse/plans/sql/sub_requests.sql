-- Distinct requests whose URL starts with /sub (case-sensitive).
SELECT DISTINCT * FROM request_archive WHERE starts_with(url, '/sub')
