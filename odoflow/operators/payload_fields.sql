-- The top-level fields of every message, as JSON text. Of a repeated name the last counts.
SELECT topic, message_id, received_at, name, arg_max(coalesce(token, 'null'), place) AS token
FROM (
    SELECT topic, message_id, received_at,
           unnest(json_keys(object)) AS name,
           unnest(json_extract(object, '$.*'))::VARCHAR AS token,
           generate_subscripts(json_keys(object), 1) AS place
    FROM {{topic_messages}}
)
GROUP BY ALL
