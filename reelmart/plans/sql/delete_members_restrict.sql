-- A member is deleted only if no row uses it.
SELECT request_id, dim_name, member_code,
       CASE WHEN used_by IS NULL THEN 'not_found' WHEN used_by = 0 THEN 'deleted' ELSE 'blocked' END AS outcome,
       coalesce(used_by, 0) AS blockers
FROM member_requests LEFT JOIN reserved_members USING (dim_name, member_code)
WHERE request_type = 'delete'
