"""Render decision trees in Graphviz DOT format."""

from __future__ import annotations

from pyspark.sql import DataFrame

_DOT_HEADER = ("digraph tree {", "node [shape=box, style=filled];")
_CLASS_COLOURS = ("#d95f02", "#1b9e77")


def with_dot_statements(nodes: DataFrame) -> DataFrame:
    """Add a `dot` column with the DOT statements for each node and the edge from its parent.

    Requires a `class_name` column. Node labels show the split, impurity, row and class counts, and
    predicted class. The fill colour indicates the class, and its opacity increases with purity.
    """
    label = r"""concat_ws(r'\n',
        concat(regexp_replace(feature, r'["\\]', r'\\$0'), ' <= ', threshold),
        format_string('%s = %.3f', criterion, impurity),
        format_string('rows = %d (%d, %d)', n_rows, n_class0, n_class1),
        class_name)"""
    colour = f"if(prediction = 0, '{_CLASS_COLOURS[0]}', '{_CLASS_COLOURS[1]}')"
    opacity = "255 * abs(n_class1 - n_class0) DIV n_rows"
    node_sql = f"""format_string(
        '%s [label="%s", fillcolor="%s%02x"];', node_id, {label}, {colour}, {opacity})"""
    edge_sql = """format_string(
        '%s -> %s [label="%s"];',
        left(node_id, depth), node_id, if(endswith(node_id, 'L'), 'yes', 'no'))"""
    return nodes.selectExpr(
        "*", f"concat_ws(' ', {node_sql}, if(depth > 0, {edge_sql}, NULL)) AS dot"
    )


def build_dot_document(nodes: DataFrame) -> DataFrame:
    """Return the ordered lines of a single tree's DOT document, ready to be written as text."""
    header_and_footer = [
        *(f"({i - len(_DOT_HEADER)}, '{line}')" for i, line in enumerate(_DOT_HEADER)),
        "(1, '}')",
    ]
    header_and_footer_df = nodes.sparkSession.sql(
        f"VALUES {', '.join(header_and_footer)} AS lines(part, dot)"
    )
    body_df = with_dot_statements(nodes).selectExpr("0 AS part", "dot")
    return header_and_footer_df.union(body_df).sort("part", "dot").select("dot")
