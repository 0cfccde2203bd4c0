WITH RECURSIVE owners AS (
    SELECT acquired_company_id AS id, acquiring_company_id AS next FROM company_deals
    WHERE acquiring_company_id <> acquired_company_id
    QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) = 1),
ways AS (
    SELECT id, next AS at, 1 AS steps, [id] AS seen FROM owners
    UNION ALL
    SELECT w.id, o.next, w.steps + 1, list_append(w.seen, w.at) FROM ways w JOIN owners o ON o.id = w.at
    WHERE NOT list_contains(w.seen, w.at)),
ends AS (SELECT w.id, w.at, w.steps FROM ways w ANTI JOIN owners o ON o.id = w.at)
SELECT o.id AS company_id, o.next AS owner_id, e.at AS final_owner_id, e.steps, e.id IS NULL AS circular, c.status AS final_status
FROM owners o LEFT JOIN ends e ON e.id = o.id LEFT JOIN companies c ON c.company_id = e.at
