-- Distinct requests answered with status 400 or more.
SELECT DISTINCT * FROM request_archive WHERE response_code >= 400
