"""The layouts the logs use, and the column names given to their fields.

Templates and measure lists come from the ``layouts`` table; the names
below turn field tokens into readable column names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.template import Template

PROXY_ACCESS = "proxy_access"
WEB_ACCESS = "web_access"
FLOW_COUNTERS = "flow_counters"

# Column names for the proxy access log fields, in template order.
PROXY_NAMES = {
    "%>a": "client",
    "%ui": "ident",
    "%un": "user_name",
    "%tl": "time_local",
    "%rm": "method",
    "%ru": "url",
    "%rv": "http_version",
    "%Hs": "status",
    "%<st": "bytes",
    "%{Referer}>h": "referer",
    "%{User-Agent}>h": "user_agent",
    "%tr": "response_time",
    "%<sb": "sb",
    "%{Content-Length}<h": "content_length",
    "%{Range}>h": "range_header",
    "%Ss": "cache_status",
    "%Sh": "hierarchy_status",
    "%rb": "rb",
    "%<a": "server_addr",
    "%hc_tag": "hc_tag",
    "%lp": "local_port",
    "%drs": "drs",
    "%{Via}>h": "via",
    "%lcse": "lcse",
    "%reqid": "reqid",
    "%{X-Request-Id}>h": "x_request_id",
}

# Column names for the web-server access log fields, in template order.
WEB_NAMES = {
    "$remote_addr": "client",
    "$remote_user": "user_name",
    "$time_local": "time_local",
    "$request": "request",
    "$scheme": "scheme",
    "$http_host": "host",
    "$status": "status",
    "$body_bytes_sent": "bytes",
    "$request_time": "request_time",
    "$http_referer": "referer",
    "$http_user_agent": "user_agent",
    "$ssl_protocol": "ssl_protocol",
    "$ssl_cipher": "ssl_cipher",
    "$upstream_addr": "upstream_addr",
    "$upstream_status": "upstream_status",
    "$upstream_response_time": "upstream_response_time",
    "$request_id": "request_id",
    "$conn_state": "conn_state",
}

# Column names for the traffic counter fields, in field order.
FLOW_NAMES = {
    "$channel": "channel",
    "$flow": "flow",
    "$post_flow": "post_flow",
    "$visit": "visit",
}


@dataclass(frozen=True)
class Layout:
    name: str
    kind: str
    template: str
    separator: str | None
    measures: tuple[str, ...]

    def compiled(self) -> Template:
        if self.kind != "template":
            raise ValueError(f"layout {self.name} is {self.kind}, not a template")
        return Template.parse(self.template)


#: The layouts of files that come without a layouts table.
DEFAULT_LAYOUTS = {
    PROXY_ACCESS: Layout(PROXY_ACCESS, "template", (
        '%>a %ui %un [%tl] "%rm %ru HTTP/%rv" %Hs %<st "%{Referer}>h" "%{User-Agent}>h" %tr %<sb "%{Content-Length}<h" "%{Range}>h"'
        ' %Ss %Sh %rb %<a %hc_tag %lp %drs Via:"%{Via}>h" %lcse %reqid %{X-Request-Id}>h'), None, ("%<st",)),
    WEB_ACCESS: Layout(WEB_ACCESS, "template", (
        '$remote_addr - $remote_user [$time_local] "$request"  "$scheme://$http_host" $status $body_bytes_sent $request_time'
        ' "$http_referer" "$http_user_agent" $ssl_protocol $ssl_cipher $upstream_addr $upstream_status $upstream_response_time'
        ' $request_id $conn_state'), None, ("$body_bytes_sent",)),
    FLOW_COUNTERS: Layout(FLOW_COUNTERS, "delimited", "$channel $flow $post_flow $visit", " ", ("$flow", "$post_flow", "$visit")),
}


def load_layout(layouts: DataFrame, name: str) -> Layout:
    """Read one layout of the layouts reference table; KeyError if there is none of that name."""
    row = layouts.filter(F.col("layout_name") == name).first()
    if row is None:
        raise KeyError(name)
    return Layout(row.layout_name, row.kind, row.template, row.separator, tuple(row.measures or ()))
