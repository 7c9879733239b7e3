"""The application's call map: edge extraction and span-to-node resolution."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.text import sql_text
from larder.operators.joins import lookup_join

MAX_INLINED_ROWS = 500
# Fields needed to resolve a span's handler and its nodes, respectively.
HANDLER_FIELDS = ("kind", "node", "method")
NODE_FIELDS = (*HANDLER_FIELDS, "page", "tables")

# The nodes that each span kind always touches, and the keys used to look up additional nodes in the map.
_FIXED_NODES = """
    CASE kind WHEN 'http' THEN array('fetch', 'cors', handler)
              WHEN 'auth' THEN array('auth')
              WHEN 'sql' THEN array('db', 'pg')
              ELSE array() END"""
_SPAN_LOOKUP_KEYS = """
    CASE kind WHEN 'http' THEN array('page:' || page)
              WHEN 'img' THEN array('page:' || page, 'image:img_static', 'image:img_file')
              WHEN 'sql' THEN transform(tables, name -> 'table:' || name) END"""
# Lookup keys for a map entry, lowest priority first: a table's label overrides the t_<table> naming convention.
_MAP_LOOKUP_KEYS = """
    CASE entry_type WHEN 'page' THEN array('page:' || label)
                    WHEN 'node' THEN array(IF(startswith(node, 'img_'), 'image:' || node, NULL),
                                           IF(startswith(node, 't_'), 'table:' || substring(node, 3), NULL),
                                           'table:' || label) END"""


class CallMap:
    """The entries of ``trace_map``: nodes, pages, routes and the call paths of user actions.

    A map typically has a few dozen rows, which are inlined into the query as literals so that spans are resolved
    during the scan. Lookups larger than ``max_inlined_rows`` fall back to joins.
    """

    def __init__(self, entries: DataFrame, max_inlined_rows: int = MAX_INLINED_ROWS):
        self.entries = entries
        self.max_inlined_rows = max_inlined_rows

    def edges(self) -> DataFrame:
        """Return the distinct directed edges between consecutive ``spine`` nodes and from the last one to each leaf."""
        spine_edges = "transform(spine, (node, place) -> struct(node AS from_node, get(spine, place + 1) AS to_node))"
        leaf_edges = "transform(leaves, leaf -> struct(try_element_at(spine, -1) AS from_node, leaf AS to_node))"
        return (
            self.entries.filter("entry_type = 'path'")
            .selectExpr(
                f"inline(concat({spine_edges}, coalesce({leaf_edges}, array())))"
            )
            .dropna()
            .distinct()
            .withColumn("edge", F.expr("from_node || '>' || to_node"))
        )

    def with_handler(self, spans: DataFrame) -> DataFrame:
        """Add ``handler`` to HTTP spans by longest-prefix route match. An empty request method matches any method.

        Ties go to the route with the lowest ``entry_id``. Also adds the ``request_method`` and ``request_path``
        used for matching.
        """
        requests = spans.selectExpr(
            "*",
            "IF(kind = 'http', coalesce(method, ''), NULL) AS request_method",
            "IF(kind = 'http', coalesce(node, ''), NULL) AS request_path",
        )
        if self._inlined_routes is None:
            return lookup_join(
                requests,
                self._join_routes(requests),
                ["request_method", "request_path"],
                "left",
            )
        route_exprs = [
            f"IF(startswith(request_path, {sql_text(route['label'])}) "
            f"AND request_method IN ('', {sql_text(route['method'] or '')}), {sql_text(route['node'])}, NULL)"
            for route in sorted(
                self._inlined_routes,
                key=lambda route: (-len(route["label"]), route["entry_id"]),
            )
        ]
        return requests.withColumn(
            "handler", F.expr(f"coalesce({', '.join([*route_exprs, 'string(NULL)'])})")
        )

    def with_nodes(self, spans: DataFrame) -> DataFrame:
        """Add ``nodes``, the distinct map nodes that each span touches. Unmapped pages and tables are omitted."""
        keyed_spans = self.with_handler(spans).withColumn(
            "asked", F.expr(_SPAN_LOOKUP_KEYS)
        )
        if self._inlined_names is None:
            resolved_spans = lookup_join(
                keyed_spans, self._join_names(keyed_spans), "asked", "left"
            )
        else:
            rows_by_priority = sorted(
                self._inlined_names, key=lambda row: (row["strength"], row["entry_id"])
            )
            node_by_key = {row["name"]: row["node"] for row in rows_by_priority}
            map_args = ", ".join(
                f"{sql_text(key)}, {sql_text(node)}"
                for key, node in node_by_key.items()
            )
            map_expr = f"CAST(map({map_args}) AS map<string, string>)"
            resolved_spans = keyed_spans.withColumn(
                "found", F.expr(f"transform(asked, name -> {map_expr}[name])")
            )
        nodes_expr = f"array_except(concat({_FIXED_NODES}, coalesce(found, array())), array(string(NULL))) AS nodes"
        return resolved_spans.selectExpr(*spans.columns, nodes_expr)

    @cached_property
    def _routes(self) -> DataFrame:
        routes = self.entries.filter(
            "entry_type = 'route' AND label IS NOT NULL AND node IS NOT NULL"
        )
        return routes.select("entry_id", "label", "method", "node")

    @cached_property
    def _names(self) -> DataFrame:
        lookup_keys = self.entries.selectExpr(
            "entry_id", "node", f"posexplode({_MAP_LOOKUP_KEYS}) AS (strength, name)"
        )
        return lookup_keys.filter("name IS NOT NULL AND node IS NOT NULL")

    @cached_property
    def _inlined_routes(self) -> list[Row] | None:
        return self._if_small(self._routes)

    @cached_property
    def _inlined_names(self) -> list[Row] | None:
        return self._if_small(self._names)

    def _if_small(self, lookup_table: DataFrame) -> list[Row] | None:
        rows = lookup_table.take(self.max_inlined_rows + 1)
        return rows if len(rows) <= self.max_inlined_rows else None

    def _join_routes(self, requests: DataFrame) -> DataFrame:
        """Resolve the handler for each distinct method and path by equi-joining path prefixes to routes."""
        request_keys = ("request_method", "request_path")
        max_route_length = self._routes.selectExpr(
            "coalesce(max(length(label)), 0)"
        ).first()[0]
        prefixes_expr = f"transform(sequence(0, least(length(request_path), {max_route_length})), n -> left(request_path, n))"
        candidates = (
            requests.select(*request_keys)
            .distinct()
            .selectExpr("*", f"explode({prefixes_expr}) AS label")
        )
        matching_routes = lookup_join(candidates, self._routes, "label").filter(
            "request_method IN ('', method)"
        )
        return matching_routes.groupBy(*request_keys).agg(
            F.expr("min_by(node, struct(-length(label), entry_id)) AS handler")
        )

    def _join_names(self, keyed_spans: DataFrame) -> DataFrame:
        """Resolve each distinct array of lookup keys (``asked``) to its matching nodes (``found``)."""
        node_lookup = self._names.groupBy("name").agg(
            F.expr("max_by(node, struct(strength, entry_id)) AS node")
        )
        lookup_keys = (
            keyed_spans.select("asked")
            .distinct()
            .selectExpr("asked", "explode(asked) AS name")
        )
        return (
            lookup_join(lookup_keys, node_lookup, "name")
            .groupBy("asked")
            .agg(F.collect_set("node").alias("found"))
        )
