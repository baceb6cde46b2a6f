WITH nodes AS (
    SELECT 'user:' || nullif(user_id, '') AS person, 'device:' || nullif(device_id, '') AS device,
           'email:' || {{clean_email}} AS email
    FROM event_target
), links(a, b) AS (
    SELECT person, device FROM nodes UNION SELECT person, email FROM nodes UNION SELECT device, email FROM nodes
)
SELECT *, count(*) OVER (PARTITION BY identity) AS identity_size FROM ({{least_connected_nodes}})
