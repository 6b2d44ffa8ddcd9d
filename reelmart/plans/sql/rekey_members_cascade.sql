-- A member's last request is granted if its id is free and no other counting request wants it.
WITH counting AS (
    SELECT dim_name, member_code, new_id
    FROM member_requests JOIN reserved_members USING (dim_name, member_code)
    WHERE request_type = 'rekey'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY dim_name, member_code)
),
granted AS (
    SELECT * FROM counting c
    WHERE NOT EXISTS (SELECT 1 FROM reserved_members m WHERE m.dim_name = c.dim_name AND m.member_id = c.new_id)
    QUALIFY count(*) OVER (PARTITION BY dim_name, new_id) = 1
)
SELECT dim_name, member_code, member_id AS old_id, coalesce(new_id, member_id) AS new_id, used_by AS facts
FROM reserved_members LEFT JOIN granted USING (dim_name, member_code)
WHERE dim_name <> 'genre'
