WITH winners AS (
    FROM event_inc
    WHERE {{fits_table}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, {{event_columns}}) = 1
)
SELECT {{event_columns}}, 'kept' AS outcome FROM event_target ANTI JOIN winners USING (id)
UNION ALL
SELECT {{event_columns}}, if(id IN (SELECT id FROM event_target), 'updated', 'inserted') FROM winners
