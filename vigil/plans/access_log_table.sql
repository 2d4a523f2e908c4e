-- Proxy access lines of istio-proxy containers as 25 typed columns; '-' is null.
WITH l AS (
  SELECT line FROM log_entries WHERE labels['container'] = 'istio-proxy'
), m AS (
  SELECT regexp_extract(line,
    '^\[([^\]]*)\] "(\S+) (\S+) (\S+)"' || repeat(' ("[^"]*"|[^\s"]+)', 20) || ' traceID=(\S+)$',
    ['start_time', 'method', 'path', 'protocol', 'response_code', 'response_flags', 'response_code_details',
     'connection_termination_details', 'upstream_transport_failure_reason', 'bytes_received', 'bytes_sent',
     'duration', 'upstream_service_time', 'forwarded_for', 'user_agent', 'request_id', 'authority',
     'upstream_host', 'upstream_cluster', 'upstream_local_address', 'downstream_local_address',
     'downstream_remote_address', 'requested_server_name', 'route_name', 'trace_id']) AS f
  FROM l
  WHERE regexp_full_match(line,
    '\[([^\]]*)\] "(\S+) (\S+) (\S+)"' || repeat(' ("[^"]*"|[^\s"]+)', 20) || ' traceID=(\S+)')
), u AS (
  SELECT f AS x FROM m
)
SELECT TRY_CAST(nullif(regexp_replace(x.start_time, '^"(.*)"$', '\1'), '-') AS TIMESTAMPTZ) AS start_time,
       nullif(regexp_replace(x.method, '^"(.*)"$', '\1'), '-') AS method,
       nullif(regexp_replace(x.path, '^"(.*)"$', '\1'), '-') AS path,
       nullif(regexp_replace(x.protocol, '^"(.*)"$', '\1'), '-') AS protocol,
       TRY_CAST(nullif(regexp_replace(x.response_code, '^"(.*)"$', '\1'), '-') AS INTEGER) AS response_code,
       nullif(regexp_replace(x.response_flags, '^"(.*)"$', '\1'), '-') AS response_flags,
       nullif(regexp_replace(x.response_code_details, '^"(.*)"$', '\1'), '-') AS response_code_details,
       nullif(regexp_replace(x.connection_termination_details, '^"(.*)"$', '\1'), '-') AS connection_termination_details,
       nullif(regexp_replace(x.upstream_transport_failure_reason, '^"(.*)"$', '\1'), '-') AS upstream_transport_failure_reason,
       TRY_CAST(nullif(regexp_replace(x.bytes_received, '^"(.*)"$', '\1'), '-') AS BIGINT) AS bytes_received,
       TRY_CAST(nullif(regexp_replace(x.bytes_sent, '^"(.*)"$', '\1'), '-') AS BIGINT) AS bytes_sent,
       TRY_CAST(nullif(regexp_replace(x.duration, '^"(.*)"$', '\1'), '-') AS BIGINT) AS duration,
       TRY_CAST(nullif(regexp_replace(x.upstream_service_time, '^"(.*)"$', '\1'), '-') AS BIGINT) AS upstream_service_time,
       nullif(regexp_replace(x.forwarded_for, '^"(.*)"$', '\1'), '-') AS forwarded_for,
       nullif(regexp_replace(x.user_agent, '^"(.*)"$', '\1'), '-') AS user_agent,
       nullif(regexp_replace(x.request_id, '^"(.*)"$', '\1'), '-') AS request_id,
       nullif(regexp_replace(x.authority, '^"(.*)"$', '\1'), '-') AS authority,
       nullif(regexp_replace(x.upstream_host, '^"(.*)"$', '\1'), '-') AS upstream_host,
       nullif(regexp_replace(x.upstream_cluster, '^"(.*)"$', '\1'), '-') AS upstream_cluster,
       nullif(regexp_replace(x.upstream_local_address, '^"(.*)"$', '\1'), '-') AS upstream_local_address,
       nullif(regexp_replace(x.downstream_local_address, '^"(.*)"$', '\1'), '-') AS downstream_local_address,
       nullif(regexp_replace(x.downstream_remote_address, '^"(.*)"$', '\1'), '-') AS downstream_remote_address,
       nullif(regexp_replace(x.requested_server_name, '^"(.*)"$', '\1'), '-') AS requested_server_name,
       nullif(regexp_replace(x.route_name, '^"(.*)"$', '\1'), '-') AS route_name,
       nullif(regexp_replace(x.trace_id, '^"(.*)"$', '\1'), '-') AS trace_id
FROM u
