-- The table records as typed events, with a flag for each fault.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS owner, try_cast(payload AS JSON) AS doc FROM ({{timed_records}})
), documents AS (
    SELECT owner, doc FROM numbered
), members AS (
    SELECT * REPLACE (if(kind IN ('OBJECT', 'ARRAY'), NULL, text) AS text)
    FROM ({{json_members}})
    WHERE kind <> 'NULL'
), properties AS (
    SELECT owner, 'APP' AS event_source,
           max(text) FILTER (path = ['questionType']) AS ep_questiontype,
           max(try_cast(text AS BIGINT))
               FILTER (path = ['session_id'] AND regexp_full_match(text, '-?\d+')) AS ep_session_id,
           max(text) FILTER (path = ['screen']) AS ep_screen,
           max(text = 'true') FILTER (path = ['from_background'] AND kind = 'BOOLEAN') AS ep_from_background,
           max(text) FILTER (path = ['label']) AS ep_label,
           bool_or(path = ['session_id']) AS has_session_id,
           bool_or(path = ['from_background']) AS has_from_background
    FROM members
    GROUP BY owner
), metadata AS (
    SELECT owner, 'WEB' AS event_source,
           first(text ORDER BY form, path) FILTER (name = 'browser_user_agent') AS meta_browser_user_agent,
           first(text ORDER BY form, path) FILTER (name = 'page_origin') AS meta_page_origin,
           first(text ORDER BY form, path) FILTER (name = 'page_path') AS meta_page_path,
           first(text ORDER BY form, path) FILTER (name = 'page_title') AS meta_page_title,
           first(text ORDER BY form, path) FILTER (name = 'page_url') AS meta_page_url,
           first(text ORDER BY form, path) FILTER (name = 'page_search') AS meta_page_search
    FROM members
    GROUP BY owner
), flagged AS (
    SELECT *,
           created_at IS NOT NULL AND event_time IS NULL AS bad_time,
           payload IS NOT NULL AND NOT is_object AS bad_json,
           has_session_id IS TRUE AND ep_session_id IS NULL AS bad_session_id,
           has_from_background IS TRUE AND ep_from_background IS NULL AS bad_from_background,
           {{has_long_text}} AS too_long
    FROM numbered
    LEFT JOIN properties USING (owner, event_source)
    LEFT JOIN metadata USING (owner, event_source)
)
SELECT * REPLACE (event_time AS created_at),
       bad_time OR bad_json OR bad_session_id OR bad_from_background AS malformed,
       id IS NOT NULL AND event_time IS NOT NULL AND NOT malformed AND NOT too_long AS loadable,
       if(event_time > event_time::DATE, event_time::DATE, NULL) AS extracted_day
FROM flagged
