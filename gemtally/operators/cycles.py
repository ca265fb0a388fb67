"""Find directed 3-cycles without enumerating the neighbour pairs of high-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs
from gemtally.operators.joins import HOT_KEY_ROWS, find_hot_keys, salted_join
from gemtally.sources.scratch import checkpointed


def find_three_cycles(edges: DataFrame, rows_per_salt: int = HOT_KEY_ROWS) -> DataFrame:
    """Return each cycle ``a``, ``b``, ``c``, smallest vertex first, with summed weights ``ab``, ``bc`` and ``ca``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, and no self-loops. Each adjacent pair is stored
    under its lower-degree endpoint, which bounds adjacency lists at sqrt(2m) entries for m pairs (Chiba and
    Nishizeki, 1985). Intersecting the lists of adjacent vertices then finds each triangle exactly once.
    """
    pairs = checkpointed(
        edges.groupBy(
            *aliased_exprs(u="least(source, target)", v="greatest(source, target)")
        ).agg(
            *aliased_exprs(
                uv="sum(IF(source < target, weight, 0))",
                vu="sum(IF(source > target, weight, 0))",
            )
        )
    )
    degrees = checkpointed(
        pairs.selectExpr("explode(array(u, v)) AS vertex").groupBy("vertex").count()
    )
    salts = find_hot_keys(degrees, "vertex", "count", rows_per_salt)
    for endpoint, other_endpoint in (("u", "v"), ("v", "u")):
        pairs = salted_join(
            pairs,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            endpoint,
            salts=salts,
            spread_by=other_endpoint,
        )

    oriented_edge = "IF(u_degree <= v_degree, struct(u, v, uv, vu), struct(v AS u, u AS v, vu AS uv, uv AS vu))"
    adjacency = checkpointed(
        pairs.selectExpr(f"inline(array({oriented_edge}))")
        .groupBy("u")
        .agg(
            *aliased_exprs(
                of_u="map_from_entries(collect_list(struct(v, struct(uv AS sent, vu AS received))))"
            )
        )
    )
    # Each edge is shuffled with a copy of its adjacency list, so omit the weights and join them back for the few triangles.
    candidate_edges = adjacency.filter("size(of_u) > 1").selectExpr(
        "u", "map_keys(of_u) AS near_u", "explode(of_u) AS (v, uv)"
    )
    triangles = (
        salted_join(
            candidate_edges,
            adjacency.toDF("v", "of_v"),
            "v",
            salts=salts,
            spread_by="u",
        )
        .selectExpr("*", "explode(array_intersect(near_u, map_keys(of_v))) AS w")
        .selectExpr("u", "v", "w", "uv", "of_v[w] AS vw")
        .join(adjacency.selectExpr("u", "explode(of_u) AS (w, uw)"), ["u", "w"])
    )
    forward_cycle = _canonical_rotation_sql(
        ("u", "v", "w"), ("uv.sent", "vw.sent", "uw.received")
    )
    reverse_cycle = _canonical_rotation_sql(
        ("u", "w", "v"), ("uw.sent", "vw.received", "uv.received")
    )
    return triangles.selectExpr(
        f"inline(array({forward_cycle}, {reverse_cycle}))"
    ).filter("least(ab, bc, ca) > 0")


def _canonical_rotation_sql(
    vertices: tuple[str, str, str], weights: tuple[str, str, str]
) -> str:
    rotations = []
    for shift in range(3):
        values = (
            *vertices[shift:],
            *vertices[:shift],
            *weights[shift:],
            *weights[:shift],
        )
        struct_fields = ", ".join(
            f"{value} AS {name}"
            for value, name in zip(values, ("a", "b", "c", "ab", "bc", "ca"))
        )
        rotations.append(f"struct({struct_fields})")
    return f"least({', '.join(rotations)})"
