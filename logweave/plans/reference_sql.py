"""Plain-SQL statements of what the jobs compute, for cross-checking.

Each statement runs in DuckDB over the collector's tables registered as
views under their table names. They restate the rules independently of the
Spark implementation: a line fits a layout when a regular expression with
one lazy group per field matches (leftmost-first matching then yields the
same first-occurrence split as the Spark jobs), measures read as integers
only when the text is an optional sign and ASCII digits.
"""

# Trim U+0000..U+0020 from both ends of a line.
_TRIM = r"regexp_replace({col}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# The proxy access layout as a pattern; groups in field order:
# 1 client, 2 ident, 3 user_name, 4 time_local, 5 method, 6 url,
# 7 http_version, 8 status, 9 bytes, 10 referer, 11 user_agent,
# 12 response_time, 13 sb, 14 content_length, 15 range_header,
# 16 cache_status, 17 hierarchy_status, 18 rb, 19 server_addr, 20 hc_tag,
# 21 local_port, 22 drs, 23 via, 24 lcse, 25 reqid, 26 x_request_id.
PROXY_PATTERN = (
    r'^(.*?) (.*?) (.*?) \[(.*?)\] "(.*?) (.*?) HTTP/(.*?)" (.*?) (.*?) "(.*?)" "(.*?)" '
    r'(.*?) (.*?) "(.*?)" "(.*?)" (.*?) (.*?) (.*?) (.*?) (.*?) (.*?) (.*?) Via:"(.*?)" '
    r'(.*?) (.*?) (.*)$'
)

# The web-server access layout as a pattern; groups in field order:
# 1 client, 2 user_name, 3 time_local, 4 request, 5 scheme, 6 host,
# 7 status, 8 bytes, 9 request_time, 10 referer, 11 user_agent,
# 12 ssl_protocol, 13 ssl_cipher, 14 upstream_addr, 15 upstream_status,
# 16 upstream_response_time, 17 request_id, 18 conn_state.
WEB_PATTERN = (
    r'^(.*?) - (.*?) \[(.*?)\] "(.*?)"  "(.*?)://(.*?)" (.*?) (.*?) (.*?) "(.*?)" "(.*?)" '
    r'(.*?) (.*?) (.*?) (.*?) (.*?) (.*?) (.*)$'
)


def measure(text: str) -> str:
    return (f"CASE WHEN {text} IS NULL THEN NULL "
            f"WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN coalesce(TRY_CAST({text} AS BIGINT), 0) ELSE 0 END")




PROXY_FIELDS = ["client", "ident", "user_name", "time_local", "method", "url", "http_version",
                "status", "bytes", "referer", "user_agent", "response_time", "sb",
                "content_length", "range_header", "cache_status", "hierarchy_status", "rb",
                "server_addr", "hc_tag", "local_port", "drs", "via", "lcse", "reqid",
                "x_request_id"]
WEB_FIELDS = ["client", "user_name", "time_local", "request", "scheme", "host", "status",
              "bytes", "request_time", "referer", "user_agent", "ssl_protocol", "ssl_cipher",
              "upstream_addr", "upstream_status", "upstream_response_time", "request_id",
              "conn_state"]


def _requests_cte(table: str, pattern: str, fields: list[str]) -> str:
    names = ", ".join(f"'{f}'" for f in fields)
    cols = ",\n    ".join(
        (measure(f"g.{f}") if f == "bytes" else f"g.{f}") + f" AS {f}" for f in fields
    )
    trim = _TRIM.format(col="line")
    return f"""{table}_data AS (
  SELECT DISTINCT file_path, line_no, received_at, {trim} AS t
  FROM {table} WHERE NOT starts_with(line, '#')
),
{table}_groups AS (
  SELECT file_path, line_no, received_at, t, regexp_extract(t, '{pattern}', [{names}]) AS g
  FROM {table}_data WHERE t <> '' AND regexp_matches(t, '{pattern}')
),
{table}_requests AS (
  SELECT file_path, line_no, received_at, t, g.bytes AS bytes_text,
    {cols}
  FROM {table}_groups
)"""


# Fitting proxy lines, one per (file_path, line_no): proxy_lines_requests.
PROXY_REQUESTS = _requests_cte("proxy_lines", PROXY_PATTERN, PROXY_FIELDS)
# Fitting web lines, one per (file_path, line_no): web_lines_requests.
WEB_REQUESTS = _requests_cte("web_lines", WEB_PATTERN, WEB_FIELDS)




def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_TIME = "try_strptime({col}, '%d/%b/%Y:%H:%M:%S %z')"

# Host of a url: after the first '://' up to the next '/', else up to the first '/'.
_URL_HOST = ("CASE WHEN strpos(url, '://') > 0 THEN split_part(substr(url, strpos(url, '://') + 3), '/', 1) "
             "ELSE split_part(url, '/', 1) END")

# -- proxy log, one fixed layout ----------------------------------------------------------

BYTES_BY_URL = _with(PROXY_REQUESTS) + """
SELECT url, CAST(sum(bytes) AS BIGINT) AS bytes FROM proxy_lines_requests GROUP BY url"""

READ_PROXY_LOG = _with(PROXY_REQUESTS) + f"""
SELECT file_path, line_no, {", ".join(PROXY_FIELDS)} FROM proxy_lines_requests"""

CAST_MEASURES = _with(PROXY_REQUESTS) + """
SELECT file_path, line_no, bytes_text, bytes FROM proxy_lines_requests"""

DROP_COMMENTS = """
SELECT DISTINCT file_path, line_no, line FROM proxy_lines WHERE NOT starts_with(line, '#')"""

MATCH_TEMPLATE = f"""
SELECT file_path, line_no,
  ({_TRIM.format(col="line")} <> '' AND regexp_matches({_TRIM.format(col="line")}, '{PROXY_PATTERN}')) AS fits
FROM (SELECT DISTINCT file_path, line_no, line FROM proxy_lines WHERE NOT starts_with(line, '#'))"""

SELECT_FIELDS = _with(PROXY_REQUESTS) + """
SELECT file_path, line_no, url, cache_status, bytes FROM proxy_lines_requests"""

DIMENSION_KEY = _with(PROXY_REQUESTS) + """
SELECT file_path, line_no, method || '||' || cache_status || '||' AS dim_key FROM proxy_lines_requests"""

SUM_BY_DIMENSIONS = _with(PROXY_REQUESTS) + """
SELECT method, status, cache_status, CAST(sum(bytes) AS BIGINT) AS bytes
FROM proxy_lines_requests GROUP BY method, status, cache_status"""

FOLD_ROWS = _with(PROXY_REQUESTS) + """
SELECT url, CAST(sum(bytes) AS BIGINT) AS bytes,
  first(referer ORDER BY file_path, line_no) AS referer,
  first(user_agent ORDER BY file_path, line_no) AS user_agent
FROM proxy_lines_requests GROUP BY url"""

GRAND_TOTAL_BYTES = _with(PROXY_REQUESTS) + """
SELECT CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS lines
FROM proxy_lines_requests HAVING count(*) > 0"""

DISTINCT_CACHE_OUTCOMES = _with(PROXY_REQUESTS) + """
SELECT DISTINCT cache_status, hierarchy_status FROM proxy_lines_requests"""

TOP_URLS_BY_BYTES = _with(PROXY_REQUESTS) + """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, url) AS INTEGER) AS rank, url, bytes
FROM (SELECT url, CAST(sum(bytes) AS BIGINT) AS bytes FROM proxy_lines_requests GROUP BY url)
ORDER BY bytes DESC, url LIMIT 20"""

HEAVY_CLIENTS = _with(PROXY_REQUESTS) + """
SELECT client, lines, lines / total AS share
FROM (SELECT client, count(*) AS lines, sum(count(*)) OVER () AS total
      FROM proxy_lines_requests GROUP BY client)
WHERE lines / total >= 0.01"""

CACHE_HIT_BYTES_BY_HOST = _with(PROXY_REQUESTS) + f"""
SELECT {_URL_HOST} AS host, count(*) AS requests,
  count(*) FILTER (WHERE contains(cache_status, 'HIT')) AS hit_requests,
  CAST(sum(bytes) AS BIGINT) AS bytes,
  CAST(coalesce(sum(bytes) FILTER (WHERE contains(cache_status, 'HIT')), 0) AS BIGINT) AS hit_bytes
FROM proxy_lines_requests GROUP BY 1"""

LATE_PROXY_LINES = _with(PROXY_REQUESTS) + f"""
SELECT file_path, line_no, event_time, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT file_path, line_no, received_at, {_TIME.format(col="time_local")} AS event_time
      FROM proxy_lines_requests)
WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 3600000000"""

BYTES_BY_URL_REPORT = _with(PROXY_REQUESTS) + """
SELECT url || '||=> ' || url || ' ' || CAST(bytes AS VARCHAR) || ' ' AS line
FROM (SELECT url, CAST(sum(bytes) AS BIGINT) AS bytes FROM proxy_lines_requests GROUP BY url)"""

RENDER_TEMPLATE = _with(PROXY_REQUESTS) + """
SELECT file_path, line_no,
  client || ' ' || ident || ' ' || user_name || ' [' || time_local || '] "' || method || ' ' || url
  || ' HTTP/' || http_version || '" ' || status || ' ' || CAST(bytes AS VARCHAR) || ' "' || referer
  || '" "' || user_agent || '" ' || response_time || ' ' || sb || ' "' || content_length || '" "'
  || range_header || '" ' || cache_status || ' ' || hierarchy_status || ' ' || rb || ' '
  || server_addr || ' ' || hc_tag || ' ' || local_port || ' ' || drs || ' Via:"' || via || '" '
  || lcse || ' ' || reqid || ' ' || x_request_id AS text
FROM proxy_lines_requests"""

CONVERT_PROXY_TO_WEB_LOG = _with(PROXY_REQUESTS) + f"""
SELECT file_path, line_no,
  client || ' - ' || user_name || ' [' || time_local || '] "' || method || ' ' || url || ' HTTP/'
  || http_version || '"  "'
  || CASE WHEN strpos(url, '://') > 0 THEN substr(url, 1, strpos(url, '://') - 1) ELSE '-' END
  || '://'
  || CASE WHEN strpos(url, '://') > 0 THEN {_URL_HOST} ELSE '-' END
  || '" ' || status || ' ' || CAST(bytes AS VARCHAR) || ' - "' || referer || '" "' || user_agent
  || '" - - - - - ' || x_request_id || ' -' AS text
FROM proxy_lines_requests"""

# -- web-server log --------------------------------------------------------------------------

READ_WEB_LOG = _with(WEB_REQUESTS) + f"""
SELECT file_path, line_no, {", ".join(WEB_FIELDS)} FROM web_lines_requests"""

KEY_MEASURE = _with(WEB_REQUESTS) + """
SELECT file_path, line_no, client AS key, bytes AS measure FROM web_lines_requests"""

SUM_BY_KEY = _with(WEB_REQUESTS) + """
SELECT host, CAST(sum(bytes) AS BIGINT) AS bytes FROM web_lines_requests GROUP BY host"""

HOURLY_WEB_BYTES_BY_HOST = _with(WEB_REQUESTS) + f"""
SELECT host, to_timestamp(floor(epoch({_TIME.format(col="time_local")}) / 3600) * 3600) AS hour,
  count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM web_lines_requests GROUP BY 1, 2"""

CLIENT_SESSIONS = _with(WEB_REQUESTS) + f"""
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY client ORDER BY event_time
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (
    SELECT client, event_time, bytes,
      CASE WHEN lag(event_time) OVER (PARTITION BY client ORDER BY event_time) IS NULL
             OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY client ORDER BY event_time))
                > 1800000000 THEN 1 ELSE 0 END AS new_session
    FROM (SELECT client, bytes, {_TIME.format(col="time_local")} AS event_time FROM web_lines_requests)
    WHERE event_time IS NOT NULL))
GROUP BY client, session_no"""

# -- client inventory ---------------------------------------------------------------------------

CURRENT_CLIENT_DIRECTORY = """
SELECT address,
  first(host_id ORDER BY updated_at DESC NULLS LAST, host_id DESC) AS host_id,
  first(site ORDER BY updated_at DESC NULLS LAST, host_id DESC) AS site,
  first(segment ORDER BY updated_at DESC NULLS LAST, host_id DESC) AS segment,
  first(owner_team ORDER BY updated_at DESC NULLS LAST, host_id DESC) AS owner_team,
  first(updated_at ORDER BY updated_at DESC NULLS LAST, host_id DESC) AS updated_at
FROM client_hosts GROUP BY address"""

_DIRECTORY = f"directory AS ({CURRENT_CLIENT_DIRECTORY})"

ENRICH = _with(WEB_REQUESTS, _DIRECTORY) + """
SELECT r.file_path, r.line_no, r.client, r.bytes, d.site, d.segment
FROM web_lines_requests r LEFT JOIN directory d ON r.client = d.address"""

# -- traffic counter files ------------------------------------------------------------------------

FLOW_LINES = r"""flow_current AS (
  SELECT file_path, max(modified_at) AS modified_at, arg_max(content, modified_at) AS content
  FROM flow_files GROUP BY file_path
),
flow_pieces AS (
  SELECT file_path, modified_at,
    string_split(regexp_replace(content, '\n+$', ''), chr(10)) AS pieces,
    regexp_replace(content, '\n+$', '') = '' AS empty
  FROM flow_current
),
flow_all_lines AS (
  SELECT file_path, modified_at, CAST(i AS BIGINT) AS line_no, pieces[i] AS line
  FROM flow_pieces, range(1, len(pieces) + 1) r(i) WHERE NOT empty
),
flow_counters AS (
  SELECT file_path, modified_at, line_no, tok[1] AS channel,
    """ + measure("tok[2]") + """ AS flow,
    """ + measure("tok[3]") + """ AS post_flow,
    """ + measure("tok[4]") + """ AS visit
  FROM (SELECT *, string_split(""" + _TRIM.format(col="line") + """, ' ') AS tok FROM flow_all_lines
        WHERE NOT starts_with(line, '#') AND """ + _TRIM.format(col="line") + """ <> '')
)"""

READ_FLOW_LOG = _with(FLOW_LINES) + """
SELECT file_path, line_no, channel, flow, post_flow, visit FROM flow_counters"""

EXPLODE_LINES = _with(FLOW_LINES) + """
SELECT file_path, line_no, line AS value FROM flow_all_lines"""

ADD_MEASURES = _with(FLOW_LINES) + """
SELECT file_path, line_no, flow, post_flow, coalesce(flow + post_flow, flow, post_flow) AS total_flow
FROM flow_counters"""

ACCUMULATE_MEASURE = _with(FLOW_LINES) + """
SELECT file_path, line_no, coalesce(flow + visit, flow, visit) AS flow, visit FROM flow_counters"""

CHANNEL_TRAFFIC = _with(FLOW_LINES) + """
SELECT file_path, channel, CAST(coalesce(sum(flow), 0) AS BIGINT) AS flow,
  CAST(coalesce(sum(visit), 0) AS BIGINT) AS visit,
  CAST(coalesce(sum(coalesce(flow + visit, flow, visit)), 0) AS BIGINT) AS new_flow
FROM flow_counters GROUP BY file_path, channel"""

_CHANNEL_TOTALS = """channel_totals AS (
  SELECT channel, CAST(coalesce(sum(flow), 0) AS BIGINT) AS flow,
    CAST(coalesce(sum(visit), 0) AS BIGINT) AS visit,
    CAST(coalesce(sum(coalesce(flow + visit, flow, visit)), 0) AS BIGINT) AS new_flow
  FROM flow_counters GROUP BY channel
)"""

CHANNEL_TRAFFIC_DIR = _with(FLOW_LINES, _CHANNEL_TOTALS) + "SELECT * FROM channel_totals"

RENDER_REPORT = _with(FLOW_LINES, _CHANNEL_TOTALS) + """
SELECT channel || '||=> ' || channel || ' ' || CAST(flow AS VARCHAR) || ' ' || CAST(visit AS VARCHAR)
  || ' ' || CAST(new_flow AS VARCHAR) || ' ' AS line FROM channel_totals"""

CHANNEL_TRAFFIC_ENRICHED = _with(FLOW_LINES, _CHANNEL_TOTALS) + """
SELECT t.channel, t.flow, t.visit, t.new_flow, c.owner_team, c.tier, c.rate_per_gb
FROM channel_totals t LEFT JOIN channels c ON t.channel = c.channel"""

JOIN_TOTALS = _with(FLOW_LINES, _CHANNEL_TOTALS, WEB_REQUESTS) + """
SELECT t.channel, t.flow, w.web_bytes
FROM channel_totals t
JOIN (SELECT host, CAST(sum(bytes) AS BIGINT) AS web_bytes FROM web_lines_requests GROUP BY host) w
  ON t.channel = w.host"""

LATEST_FLOW_FILES = r"""
SELECT file_path, max(modified_at) AS modified_at, count(DISTINCT modified_at) AS versions,
  CAST(len(list_filter(string_split(arg_max(content, modified_at), chr(10)),
       lambda x: NOT starts_with(x, '#') AND regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''))
       AS BIGINT) AS lines
FROM flow_files GROUP BY file_path"""

# -- delivery audits --------------------------------------------------------------------------------

REDELIVERED_LINES = """
SELECT 'proxy' AS source, file_path, line_no, count(*) AS copies FROM proxy_lines
GROUP BY file_path, line_no HAVING count(*) > 1
UNION ALL
SELECT 'web', file_path, line_no, count(*) FROM web_lines
GROUP BY file_path, line_no HAVING count(*) > 1"""

# -- proxy log with '#Fields: ' headers ---------------------------------------------------------------
# Written for the three proxy layouts the logs use; a header naming any
# other template governs lines that fit nothing.

PROXY_SHORT_PATTERN = r"^(.*?) (.*?) (.*)$"  # bytes, client, url
PROXY_STATUS_PATTERN = r"^(.*?) (.*?) (.*?) (.*)$"  # client, url, status, bytes
PROXY_ACCESS_TEMPLATE = ('%>a %ui %un [%tl] "%rm %ru HTTP/%rv" %Hs %<st "%{Referer}>h" '
                         '"%{User-Agent}>h" %tr %<sb "%{Content-Length}<h" "%{Range}>h" %Ss %Sh %rb '
                         '%<a %hc_tag %lp %drs Via:"%{Via}>h" %lcse %reqid %{X-Request-Id}>h')

HEADER_LINES = f"""proxy_unique AS (SELECT DISTINCT file_path, line_no, received_at, line FROM proxy_lines),
proxy_in_force AS (
  SELECT file_path, line_no, received_at, line,
    coalesce(last_value(CASE WHEN starts_with(line, '#Fields: ')
                             THEN {_TRIM.format(col="substr(line, 10)")} END IGNORE NULLS)
               OVER (PARTITION BY file_path ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             '{PROXY_ACCESS_TEMPLATE}') AS template
  FROM proxy_unique
),
proxy_header_data AS (
  SELECT file_path, line_no, received_at, template, {_TRIM.format(col="line")} AS t
  FROM proxy_in_force WHERE NOT starts_with(line, '#') AND {_TRIM.format(col="line")} <> ''
),
proxy_header_parsed AS (
  SELECT file_path, line_no, template, t,
    CASE template
      WHEN '{PROXY_ACCESS_TEMPLATE}' THEN regexp_matches(t, '{PROXY_PATTERN}')
      WHEN '%<st %>a %ru' THEN regexp_matches(t, '{PROXY_SHORT_PATTERN}')
      WHEN '%>a %ru %Hs %<st' THEN regexp_matches(t, '{PROXY_STATUS_PATTERN}')
      ELSE false END AS fits,
    CASE template
      WHEN '{PROXY_ACCESS_TEMPLATE}' THEN regexp_extract(t, '{PROXY_PATTERN}', 6)
      WHEN '%<st %>a %ru' THEN regexp_extract(t, '{PROXY_SHORT_PATTERN}', 3)
      WHEN '%>a %ru %Hs %<st' THEN regexp_extract(t, '{PROXY_STATUS_PATTERN}', 2) END AS url,
    CASE template
      WHEN '{PROXY_ACCESS_TEMPLATE}' THEN regexp_extract(t, '{PROXY_PATTERN}', 1)
      WHEN '%<st %>a %ru' THEN regexp_extract(t, '{PROXY_SHORT_PATTERN}', 2)
      WHEN '%>a %ru %Hs %<st' THEN regexp_extract(t, '{PROXY_STATUS_PATTERN}', 1) END AS client,
    {measure(f"""CASE template
      WHEN '{PROXY_ACCESS_TEMPLATE}' THEN regexp_extract(t, '{PROXY_PATTERN}', 9)
      WHEN '%<st %>a %ru' THEN regexp_extract(t, '{PROXY_SHORT_PATTERN}', 1)
      WHEN '%>a %ru %Hs %<st' THEN regexp_extract(t, '{PROXY_STATUS_PATTERN}', 4) END""")} AS bytes
  FROM proxy_header_data
)"""

BYTES_BY_URL_WITH_HEADERS = _with(HEADER_LINES) + """
SELECT url, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM proxy_header_parsed
WHERE fits GROUP BY url"""

_CLIENT_JOIN = """client_join AS (
  SELECT p.client, p.proxy_bytes, w.web_bytes
  FROM (SELECT client, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS proxy_bytes
        FROM proxy_header_parsed WHERE fits GROUP BY client) p
  JOIN (SELECT client, CAST(sum(bytes) AS BIGINT) AS web_bytes
        FROM web_lines_requests GROUP BY client) w ON p.client = w.client
)"""

CLIENT_BYTES_JOIN = _with(HEADER_LINES, WEB_REQUESTS, _CLIENT_JOIN) + "SELECT * FROM client_join"

RENDER_JOIN_REPORT = _with(HEADER_LINES, WEB_REQUESTS, _CLIENT_JOIN) + """
SELECT client || ' (' || CAST(proxy_bytes AS VARCHAR) || ',' || CAST(web_bytes AS VARCHAR) || ') '
  || CAST(web_bytes AS VARCHAR) AS line FROM client_join"""

CLIENT_BYTES_BY_SITE = _with(HEADER_LINES, _DIRECTORY) + """
SELECT d.site, count(*) AS clients, CAST(sum(p.proxy_bytes) AS BIGINT) AS bytes
FROM (SELECT client, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS proxy_bytes
      FROM proxy_header_parsed WHERE fits AND client IS NOT NULL GROUP BY client) p
LEFT JOIN directory d ON p.client = d.address
GROUP BY d.site"""

BAD_LINE_REPORT = _with(HEADER_LINES) + f"""
SELECT u.file_path, count(*) AS lines,
  count(*) FILTER (WHERE starts_with(u.line, '#')) AS comments,
  count(*) FILTER (WHERE starts_with(u.line, '#Fields: ')) AS headers,
  count(*) FILTER (WHERE NOT starts_with(u.line, '#') AND {_TRIM.format(col="u.line")} = '') AS blank,
  count(*) FILTER (WHERE p.fits) AS fitting,
  count(*) FILTER (WHERE NOT p.fits) AS not_fitting,
  min(u.line_no) FILTER (WHERE NOT p.fits) AS first_bad_line_no
FROM proxy_unique u LEFT JOIN proxy_header_parsed p USING (file_path, line_no)
GROUP BY u.file_path"""

LAYOUT_CHANGES_BY_FILE = f"""
WITH u AS (SELECT DISTINCT file_path, line_no, line FROM proxy_lines),
h AS (
  SELECT file_path, line_no, {_TRIM.format(col="substr(line, 10)")} AS template,
    lead(line_no) OVER (PARTITION BY file_path ORDER BY line_no) AS next_line_no
  FROM u WHERE starts_with(line, '#Fields: ')
)
SELECT h.file_path, h.line_no, h.template,
  (SELECT count(*) FROM u WHERE u.file_path = h.file_path AND u.line_no > h.line_no
     AND (h.next_line_no IS NULL OR u.line_no < h.next_line_no)
     AND NOT starts_with(u.line, '#') AND {_TRIM.format(col="u.line")} <> '') AS data_lines
FROM h"""

# -- loads ----------------------------------------------------------------------------------

INGEST_WEB_LOG = _with(WEB_REQUESTS) + f"""
SELECT file_path, line_no, received_at, {", ".join(WEB_FIELDS)},
  {_TIME.format(col="time_local")} AS event_time
FROM web_lines_requests"""

INGEST_FLOW_COUNTERS = _with(FLOW_LINES) + """
SELECT file_path, modified_at, line_no, channel, flow, post_flow, visit FROM flow_counters"""

INCREMENTAL_BYTES_BY_URL = _with(PROXY_REQUESTS) + """
SELECT url, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS lines FROM proxy_lines_requests GROUP BY url"""


# Fields of the two other proxy layouts, in template order.
_PROXY_SHORT_FIELDS = ["bytes", "client", "url"]
_PROXY_STATUS_FIELDS = ["client", "url", "status", "bytes"]


def _typed_proxy_select(template: str, pattern: str, fields: list[str]) -> str:
    names = ", ".join(f"'{f}'" for f in fields)
    cols = []
    for f in PROXY_FIELDS:
        if f not in fields:
            cols.append(("CAST(NULL AS BIGINT)" if f == "bytes" else "CAST(NULL AS VARCHAR)") + f" AS {f}")
        elif f == "bytes":
            cols.append(measure("g.bytes") + " AS bytes")
        else:
            cols.append(f"g.{f} AS {f}")
    event = (_TIME.format(col="g.time_local") if "time_local" in fields
             else "CAST(NULL AS TIMESTAMPTZ)") + " AS event_time"
    return f"""SELECT file_path, line_no, received_at, template, {", ".join(cols)}, {event}
FROM (SELECT *, regexp_extract(t, '{pattern}', [{names}]) AS g FROM proxy_header_data
      WHERE template = '{template}' AND regexp_matches(t, '{pattern}'))"""


INGEST_PROXY_LOG = _with(HEADER_LINES) + "\nUNION ALL\n".join([
    _typed_proxy_select(PROXY_ACCESS_TEMPLATE, PROXY_PATTERN, PROXY_FIELDS),
    _typed_proxy_select("%<st %>a %ru", PROXY_SHORT_PATTERN, _PROXY_SHORT_FIELDS),
    _typed_proxy_select("%>a %ru %Hs %<st", PROXY_STATUS_PATTERN, _PROXY_STATUS_FIELDS),
])
