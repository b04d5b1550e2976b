"""DuckDB reference SQL for the genealogy queries. Tests compare the Spark results against it."""

from lotloom.plans.holds.sql import HOLD_PERIODS_CTE
from lotloom.plans.production.sql import COMPONENT_USAGE_CTE

_EDGES_CTE = f"""
{COMPONENT_USAGE_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT w.order_no AS feeder, u.order_no AS fed
    FROM uses u JOIN work_orders w ON mo_no = left(material_lot, 12) WHERE w.order_no <> u.order_no)"""

TRACE_HELD_MATERIAL = f"""
WITH RECURSIVE {_EDGES_CTE}, {HOLD_PERIODS_CTE},
reached (order_no, hops, held_lot_no) USING KEY (order_no) AS (
    SELECT order_no, 1, min(material_lot) FROM uses
    WHERE material_lot IN (SELECT lot_no FROM holds WHERE released IS NULL) GROUP BY order_no
    UNION ALL
    SELECT fed, hops + 1, min(held_lot_no) FROM reached JOIN links ON feeder = order_no
    WHERE fed NOT IN (SELECT order_no FROM recurring.reached) GROUP BY fed, hops)
FROM reached"""

ORDER_FAMILIES = f"""
WITH RECURSIVE {_EDGES_CTE},
neighbours AS (FROM links UNION SELECT fed, feeder FROM links),
members (order_no, family_id) USING KEY (order_no) AS (
    SELECT order_no, order_no FROM (SELECT order_no FROM work_orders UNION SELECT order_no FROM production_ops)
    WHERE order_no IS NOT NULL
    UNION ALL
    SELECT fed, min(m.family_id) FROM members m JOIN neighbours ON feeder = m.order_no
    JOIN recurring.members known ON known.order_no = fed AND m.family_id < known.family_id GROUP BY fed)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM members"""

ORDER_GENEALOGY = f"""
WITH RECURSIVE {_EDGES_CTE},
paths (order_no, ancestor_order_no, hops) USING KEY (order_no, ancestor_order_no) AS (
    SELECT fed, feeder, 1 FROM links
    UNION ALL
    SELECT DISTINCT fed, p.ancestor_order_no, p.hops + 1 FROM paths p JOIN links ON feeder = p.order_no
    ANTI JOIN recurring.paths known ON known.order_no = fed AND known.ancestor_order_no = p.ancestor_order_no
    WHERE fed <> p.ancestor_order_no)
SELECT *, ancestor_order_no NOT IN (SELECT fed FROM links) AS is_origin FROM paths"""
