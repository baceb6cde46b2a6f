WITH anonymous AS (
    SELECT DISTINCT device_id, created_at, id
    FROM event_target
    WHERE device_id <> '' AND created_at IS NOT NULL AND coalesce(user_id, '') = ''
)
SELECT anonymous.*, known.user_id, epoch_us(known.created_at) - epoch_us(anonymous.created_at) AS offset_micros
FROM anonymous
LEFT JOIN event_target AS known
    ON known.device_id = anonymous.device_id AND known.user_id <> ''
   AND abs(epoch_us(known.created_at) - epoch_us(anonymous.created_at)) <= 24 * 3600e6
QUALIFY row_number() OVER (
    PARTITION BY anonymous.device_id, anonymous.created_at, anonymous.id
    ORDER BY abs(offset_micros), offset_micros DESC, known.user_id
) = 1
