-- Each dimension's reserved member, then its values numbered in their own order.
SELECT dim_name, member_code, member_id, decade FROM reserved_members
