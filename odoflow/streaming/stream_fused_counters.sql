SELECT * FROM {{stream_chain}}
