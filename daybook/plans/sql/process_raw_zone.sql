SELECT {{event_columns}}, dt FROM ({{conformed_responses}}) WHERE NOT malformed
