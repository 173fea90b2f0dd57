SELECT user_id, change_id, changed_at, display_name, segment, market
FROM profile_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
