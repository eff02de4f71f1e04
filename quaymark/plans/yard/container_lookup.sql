SELECT DISTINCT r.container_number AS requested_number, c.status IS NOT NULL AS found, c.*
FROM container_requests r LEFT JOIN {{container_records}} c ON c.container_number = upper(r.container_number)
WHERE r.container_number IS NOT NULL
