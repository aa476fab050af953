"""DuckDB SQL for the graph queries."""


def symmetrize(edges: str) -> str:
    """Build a subquery of distinct edges in both directions, excluding self-loops."""
    return f"""(
        SELECT DISTINCT unnest([src, dst]) AS src, unnest([e.dst, e.src]) AS dst
        FROM {edges} e WHERE e.src <> e.dst)"""


def components(edges: str) -> str:
    """Build a connected components subquery returning ``doc_id`` and ``component``.

    Labels propagate from local minima to nodes with larger ids.
    """
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED {symmetrize(edges)},
        reached(doc_id, origin) AS (
            SELECT src, src FROM links GROUP BY src HAVING min(dst) > src
            UNION
            SELECT dst, origin FROM reached JOIN links ON src = doc_id WHERE dst > origin)
        SELECT doc_id, min(origin) AS component FROM reached GROUP BY doc_id)"""


def member_lists(labels: str) -> str:
    """Build a query returning ``component``, ``n_docs`` and the sorted non-root ``members``."""
    return f"""
        SELECT component, count(*) + 1 AS n_docs, string_agg(doc_id, ' ' ORDER BY doc_id) AS members
        FROM {labels} WHERE doc_id <> component GROUP BY component"""


def _large_star(edges: str) -> str:
    return f"""(
        SELECT DISTINCT v AS src, m AS dst FROM (
            SELECT src AS u, dst AS v, least(src, min(dst) OVER (PARTITION BY src)) AS m
            FROM {symmetrize(edges)})
        WHERE v > u)"""


def _small_star(edges: str) -> str:
    return f"""(
        SELECT DISTINCT v AS src, m AS dst FROM (
            SELECT unnest(list_append(list(dst), src)) AS v, min(dst) AS m
            FROM {symmetrize(edges)} WHERE dst < src GROUP BY src)
        WHERE v <> m)"""


def _capped_search(n_rounds: int) -> str:
    """Unroll all large-star/small-star rounds; any rounds after convergence are no-ops."""
    round_ctes = ", ".join(
        f"large_{n} AS MATERIALIZED {_large_star(f'small_{n - 1}')}, "
        f"small_{n} AS MATERIALIZED {_small_star(f'large_{n}')}"
        for n in range(1, n_rounds + 1)
    )
    return f"""
        WITH small_0 AS (SELECT src, dst FROM match_edges), {round_ctes}
        SELECT src, dst,
               NOT EXISTS (FROM large_{n_rounds} EXCEPT FROM small_{n_rounds - 1})
               AND NOT EXISTS (FROM small_{n_rounds} EXCEPT FROM large_{n_rounds}) AS converged
        FROM small_{n_rounds}"""


SYMMETRIC_EDGES = (
    "SELECT src, dst FROM match_edges UNION ALL SELECT dst, src FROM match_edges"
)

ORIENTED_EDGES = """
    SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst FROM match_edges e"""

LARGE_STAR_EDGES = f"SELECT * FROM {_large_star('match_edges')}"

SMALL_STAR_EDGES = f"SELECT * FROM {_small_star('match_edges')}"

ADDED_EDGES = f"{LARGE_STAR_EDGES} EXCEPT SELECT src, dst FROM match_edges"

NON_ROOT_LABELS = f"SELECT * FROM {components('match_edges')} WHERE doc_id <> component"

EDGES_AFTER_TEN_ROUNDS = _capped_search(10)

COMPONENT_MEMBERS = member_lists(components("match_edges"))

COMPONENT_LINES = f"""
    SELECT component, n_docs, component || ' ' || members AS line FROM ({COMPONENT_MEMBERS})"""
