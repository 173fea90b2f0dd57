WITH versions AS (
    SELECT *
    FROM profile_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT user_id,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to,
       change_id, display_name, segment, market
FROM versions
QUALIFY NOT is_deleted
