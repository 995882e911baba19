"""Reference SQL (DuckDB dialect) stating what the hierarchy, ownership,
report and analytics queries return.

Each constant is a complete query over the input tables registered as views
(company_relations, land_ownership, report_requests, relation_changes).  The
tests run them in DuckDB and compare with the Spark jobs.  Shared pieces are
common table expressions defined once below.
"""

# Distinct edges and the recursive expansion from every top company.
INDEX_CTES = r"""
e AS (SELECT DISTINCT company_id, parent FROM company_relations WHERE company_id IS NOT NULL),
idx(root_id, company_id, path) AS (
    SELECT DISTINCT company_id, company_id, [company_id] FROM e
    WHERE parent IS NULL OR parent = ''
    UNION ALL
    SELECT i.root_id, e.company_id, list_append(i.path, e.company_id)
    FROM idx i JOIN e ON e.parent = i.company_id
    WHERE NOT list_contains(i.path, e.company_id)),
ix AS (SELECT root_id, company_id, CAST(len(path) - 1 AS INTEGER) AS depth, path FROM idx),
kids AS (SELECT root_id, path[1:len(path) - 1] AS path, count(*) AS children
         FROM ix WHERE depth > 0 GROUP BY ALL),
lo AS (SELECT ix.*, k.children IS NULL AS is_leaf,
              row_number() OVER (PARTITION BY ix.root_id ORDER BY ix.path) AS line_no
       FROM ix LEFT JOIN kids k ON k.root_id = ix.root_id AND k.path = ix.path)
"""

# Parcel counts and descriptions of the distinct company rows.
DESCRIPTION_CTES = r"""
pc AS (SELECT company_id, count(*) AS parcel_count FROM land_ownership GROUP BY company_id),
cd AS (SELECT r.company_id, r.name, r.parent,
              CASE WHEN r.company_id IS NULL THEN NULL ELSE pc.parcel_count END AS parcel_count,
              CASE WHEN pc.parcel_count > 0
                   THEN r.company_id || ' ;' || r.name || ' ;owner of '
                        || CAST(pc.parcel_count AS VARCHAR) || ' land parcels'
                   ELSE r.company_id || ' ;' || r.name
                        || ' ; No information about land parcels ownership number' END
                  AS description
       FROM (SELECT DISTINCT company_id, name, parent FROM company_relations) r
       LEFT JOIN pc ON pc.company_id = r.company_id),
dsc AS (SELECT company_id, min(description) AS description FROM cd
        WHERE company_id IS NOT NULL GROUP BY company_id)
"""

# Report lines of every group.
REPORT_CTES = r"""
rep AS (SELECT lo.root_id, lo.line_no, lo.company_id, lo.depth, lo.path, lo.is_leaf,
               dsc.description
        FROM lo LEFT JOIN dsc ON dsc.company_id = lo.company_id)
"""

# A company id written as a Python string literal (backslash, quotes, tab,
# line feed and carriage return escaped).
_ESCAPED = (r"replace(replace(replace(replace(company_id, '\', '\\'), chr(9), '\t'), "
            r"chr(10), '\n'), chr(13), '\r')")
QUOTED_ID = (r"CASE WHEN contains(company_id, '''') AND NOT contains(company_id, '""') "
             r"THEN '""' || " + _ESCAPED + r" || '""' "
             r"ELSE '''' || replace(" + _ESCAPED + r", '''', '\''') || '''' END")

NESTED_CTES = r"""
nx AS (SELECT lo.*, lead(depth) OVER (PARTITION BY root_id ORDER BY line_no) AS next_depth
       FROM lo),
tok AS (SELECT root_id, line_no,
               """ + QUOTED_ID + r""" || ': ' ||
               CASE WHEN NOT is_leaf THEN '{'
                    ELSE 'None' || repeat('}', depth - coalesce(next_depth, 0))
                         || CASE WHEN next_depth IS NULL THEN '' ELSE ', ' END END AS t
        FROM nx),
nested AS (SELECT root_id, '{' || string_agg(t, '' ORDER BY line_no) || '}'
                      AS hierarchical_structure
           FROM tok GROUP BY root_id)
"""

REPORT_LINE = r"""repeat(CASE WHEN is_leaf THEN '└──' ELSE '├──' END, {depth})
    || ' ' || coalesce(description, 'None')"""

HIERARCHY_INDEX_SQL = "WITH RECURSIVE" + INDEX_CTES + "SELECT root_id, company_id, depth, path FROM ix"

ROOT_COMPANIES_SQL = r"""
SELECT DISTINCT company_id FROM company_relations
WHERE company_id IS NOT NULL AND (parent IS NULL OR parent = '')
"""

CHILDREN_OF_SQL = r"""
SELECT DISTINCT q.request_id, c.company_id AS child_id
FROM report_requests q JOIN company_relations c ON c.parent = q.company_id
WHERE q.company_id <> '' AND c.company_id IS NOT NULL
  AND q.company_id IN (SELECT company_id FROM company_relations WHERE company_id IS NOT NULL)
"""

CHILD_LISTS_SQL = r"""
SELECT parent, list_sort(coalesce(list(company_id) FILTER (WHERE company_id IS NOT NULL),
                                  CAST([] AS VARCHAR[]))) AS company_list
FROM company_relations GROUP BY parent
"""

LEAF_FLAGS_SQL = "WITH RECURSIVE" + INDEX_CTES + \
    "SELECT root_id, path, company_id, is_leaf FROM lo"

TREE_ORDER_SQL = "WITH RECURSIVE" + INDEX_CTES + \
    "SELECT root_id, line_no, company_id, depth FROM lo"

GROUP_MEMBERS_SQL = "WITH RECURSIVE" + INDEX_CTES + \
    "SELECT DISTINCT root_id, company_id FROM ix"

NESTED_HIERARCHY_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + NESTED_CTES + \
    "SELECT root_id, hierarchical_structure FROM nested"

MEMBER_HIERARCHY_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + NESTED_CTES + r"""
SELECT m.company_id, m.root_id, n.hierarchical_structure
FROM (SELECT DISTINCT root_id, company_id FROM ix) m JOIN nested n USING (root_id)
"""

SUBTREE_SQL = "WITH RECURSIVE" + INDEX_CTES + r"""
SELECT q.request_id, ix.root_id, ix.path, ix.company_id,
       CAST(ix.depth - (list_position(ix.path, q.company_id) - 1) AS INTEGER) AS depth
FROM report_requests q JOIN ix ON list_contains(ix.path, q.company_id)
WHERE q.company_id IS NOT NULL
"""

ANCESTOR_CHAIN_SQL = "WITH RECURSIVE" + INDEX_CTES + r"""
SELECT q.request_id, ix.root_id, ix.path, ix.depth
FROM report_requests q JOIN ix ON ix.company_id = q.company_id
"""

DESCENDANT_COUNTS_SQL = "WITH RECURSIVE" + INDEX_CTES + r"""
SELECT a.root_id, a.path, a.company_id,
       count(*) FILTER (WHERE b.depth = a.depth + 1) AS children,
       count(b.path) AS descendants
FROM ix a LEFT JOIN ix b
  ON b.root_id = a.root_id AND b.depth > a.depth AND b.path[1:len(a.path)] = a.path
GROUP BY a.root_id, a.path, a.company_id
"""

PARCEL_COUNTS_SQL = r"""
SELECT company_id, count(*) AS parcel_count FROM land_ownership GROUP BY company_id
"""

OWNERSHIP_LABEL_SQL = r"""
SELECT company_id, 'owner of ' || CAST(count(*) AS VARCHAR) || ' land parcels' AS count_result
FROM land_ownership GROUP BY company_id
"""

PROJECT_INPUTS_SQL = r"""
SELECT company_id AS company_id_cr, name, parent FROM company_relations
"""

COMPANY_PARCELS_SQL = "WITH" + DESCRIPTION_CTES + \
    "SELECT company_id, name, parent, parcel_count FROM cd"

COMPANY_DESCRIPTION_SQL = "WITH" + DESCRIPTION_CTES + \
    "SELECT company_id, name, description FROM cd"

DESCRIPTION_LOOKUP_SQL = "WITH" + DESCRIPTION_CTES + r"""
SELECT q.request_id, d.description
FROM report_requests q
JOIN (SELECT DISTINCT company_id, description FROM cd) d ON d.company_id = q.company_id
"""

TREE_REPORT_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + REPORT_CTES + \
    "SELECT root_id, line_no, company_id, " + REPORT_LINE.format(depth="depth") + \
    " AS line FROM rep"

# The requested company: the owner with the most ownership rows (ties: least id).
_TOP_OWNER = r"""
top AS (SELECT company_id AS requested_id FROM land_ownership WHERE company_id IS NOT NULL
        GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1)
"""

COMPANY_TREE_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + \
    REPORT_CTES + "," + _TOP_OWNER + r"""
SELECT t.requested_id, r.root_id, r.line_no, r.company_id, """ + \
    REPORT_LINE.format(depth="r.depth") + r""" AS line
FROM top t JOIN (SELECT DISTINCT root_id, company_id FROM ix) g ON g.company_id = t.requested_id
JOIN rep r ON r.root_id = g.root_id
"""

REPORT_BATCH_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + \
    REPORT_CTES + r"""
SELECT q.request_id, r.root_id, r.line_no, r.company_id,
       """ + REPORT_LINE.format(depth="r.depth + coalesce(q.indent, 0)") + r""" AS line
FROM report_requests q
JOIN (SELECT DISTINCT root_id, company_id FROM ix) g ON g.company_id = q.company_id
JOIN rep r ON r.root_id = g.root_id
WHERE q.from_root
UNION ALL
SELECT q.request_id, r.root_id, r.line_no, r.company_id,
       """ + REPORT_LINE.format(
    depth="r.depth - (list_position(r.path, q.company_id) - 1) + coalesce(q.indent, 0)") + r"""
FROM report_requests q JOIN rep r ON list_contains(r.path, q.company_id)
WHERE NOT q.from_root AND q.company_id IS NOT NULL
"""

HIERARCHY_LOOKUP_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + NESTED_CTES + r"""
SELECT q.request_id, n.root_id, n.hierarchical_structure
FROM report_requests q
JOIN (SELECT DISTINCT root_id, company_id FROM ix) g ON g.company_id = q.company_id
JOIN nested n ON n.root_id = g.root_id
"""

REQUEST_OUTCOMES_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + \
    REPORT_CTES + r""",
answers AS (
    SELECT q.request_id FROM report_requests q
    JOIN (SELECT DISTINCT root_id, company_id FROM ix) g ON g.company_id = q.company_id
    JOIN rep r ON r.root_id = g.root_id WHERE q.from_root
    UNION ALL
    SELECT q.request_id FROM report_requests q JOIN rep r ON list_contains(r.path, q.company_id)
    WHERE NOT q.from_root AND q.company_id IS NOT NULL),
n AS (SELECT request_id, count(*) AS lines FROM answers GROUP BY request_id)
SELECT q.request_id,
       CASE WHEN q.company_id IS NULL OR q.company_id = '' THEN 'missing'
            WHEN q.company_id NOT IN (SELECT company_id FROM company_relations
                                      WHERE company_id IS NOT NULL) THEN 'unknown'
            WHEN q.company_id NOT IN (SELECT company_id FROM ix) THEN 'ungrouped'
            ELSE 'ok' END AS status,
       coalesce(n.lines, 0) AS lines
FROM report_requests q LEFT JOIN n USING (request_id)
"""

# --- analytics ------------------------------------------------------------------

_MEMBER_LAND = r"""
gm AS (SELECT DISTINCT root_id, company_id FROM ix),
op AS (SELECT DISTINCT company_id, land_id FROM land_ownership
       WHERE company_id IS NOT NULL AND land_id IS NOT NULL)
"""

GROUP_SUMMARY_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _MEMBER_LAND + r""",
pc AS (SELECT company_id, count(*) AS n FROM land_ownership GROUP BY company_id),
shape AS (SELECT root_id, count(*) AS nodes, CAST(max(depth) AS INTEGER) AS max_depth,
                 count(*) FILTER (WHERE is_leaf) AS leaves FROM lo GROUP BY root_id),
held AS (SELECT gm.root_id, count(*) AS members, coalesce(sum(pc.n), 0) AS parcel_rows
         FROM gm LEFT JOIN pc ON pc.company_id = gm.company_id GROUP BY gm.root_id),
dp AS (SELECT gm.root_id, count(DISTINCT op.land_id) AS distinct_parcels
       FROM gm JOIN op ON op.company_id = gm.company_id GROUP BY gm.root_id)
SELECT shape.root_id, held.members, shape.nodes, shape.max_depth, shape.leaves,
       CAST(held.parcel_rows AS BIGINT) AS parcel_rows,
       coalesce(dp.distinct_parcels, 0) AS distinct_parcels
FROM shape JOIN held USING (root_id) LEFT JOIN dp USING (root_id)
"""

GROUP_PARCEL_TOTALS_SQL = "WITH RECURSIVE" + INDEX_CTES + r""",
pc AS (SELECT company_id, count(*) AS n FROM land_ownership GROUP BY company_id),
own AS (SELECT ix.root_id, ix.path, ix.company_id, coalesce(pc.n, 0) AS own_parcels
        FROM ix LEFT JOIN pc ON pc.company_id = ix.company_id)
SELECT a.root_id, a.path, a.company_id, a.own_parcels,
       CAST(sum(b.own_parcels) AS BIGINT) AS total_parcels
FROM own a JOIN own b ON b.root_id = a.root_id AND b.path[1:len(a.path)] = a.path
GROUP BY a.root_id, a.path, a.company_id, a.own_parcels
"""

TOP_LANDHOLDING_GROUPS_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _MEMBER_LAND + r""",
dp AS (SELECT r.root_id, count(DISTINCT op.land_id) AS distinct_parcels
       FROM (SELECT DISTINCT root_id FROM ix) r
       LEFT JOIN gm ON gm.root_id = r.root_id
       LEFT JOIN op ON op.company_id = gm.company_id GROUP BY r.root_id)
SELECT CAST(row_number() OVER (ORDER BY distinct_parcels DESC, root_id) AS INTEGER) AS rank,
       root_id, distinct_parcels
FROM dp ORDER BY distinct_parcels DESC, root_id LIMIT 20
"""

PARCEL_CONTROLLING_GROUPS_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _MEMBER_LAND + r"""
SELECT op.land_id, gm.root_id, count(DISTINCT gm.company_id) AS owners
FROM gm JOIN op ON op.company_id = gm.company_id GROUP BY op.land_id, gm.root_id
"""

CROSS_GROUP_SHARED_PARCELS_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _MEMBER_LAND + r""",
units AS (SELECT op.land_id, op.company_id,
                 CASE WHEN gm.root_id IS NULL THEN 'o:' || op.company_id
                      ELSE 'g:' || gm.root_id END AS unit
          FROM op LEFT JOIN gm ON gm.company_id = op.company_id)
SELECT land_id, count(DISTINCT unit) AS units, list_sort(list(DISTINCT company_id)) AS owners
FROM units GROUP BY land_id HAVING count(DISTINCT unit) >= 2
"""

JOINT_LANDHOLDING_GROUPS_SQL = "WITH RECURSIVE" + INDEX_CTES + r""",
held AS (SELECT DISTINCT o.land_id, coalesce(ix.root_id, o.company_id) AS unit
         FROM land_ownership o LEFT JOIN ix ON ix.company_id = o.company_id
         WHERE o.land_id IS NOT NULL AND o.company_id IS NOT NULL),
sizes AS (SELECT unit, count(*) AS parcels FROM held GROUP BY unit)
SELECT a.unit AS unit_a, b.unit AS unit_b, count(*) AS shared_parcels, any_value(sa.parcels) AS parcels_a,
       any_value(sb.parcels) AS parcels_b
FROM held a JOIN held b ON b.land_id = a.land_id AND a.unit < b.unit
JOIN sizes sa ON sa.unit = a.unit JOIN sizes sb ON sb.unit = b.unit
GROUP BY a.unit, b.unit
"""

GROUP_CONTROL_CHAIN_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _MEMBER_LAND + r"""
SELECT op.land_id, lo.root_id, lo.line_no AS owner_line_no, CAST(k - 1 AS INTEGER) AS level,
       lo.company_id AS owner_id, lo.path[k] AS company_id
FROM op JOIN lo ON lo.company_id = op.company_id, unnest(generate_series(1, len(lo.path))) AS t(k)
"""

DEPTH_HISTOGRAM_SQL = "WITH RECURSIVE" + INDEX_CTES + r"""
SELECT depth, count(*) AS nodes, count(DISTINCT company_id) AS companies FROM ix GROUP BY depth
"""

# --- data quality -------------------------------------------------------------------

ORPHAN_COMPANIES_SQL = r"""
SELECT DISTINCT company_id, parent FROM company_relations
WHERE company_id IS NOT NULL AND parent IS NOT NULL AND parent <> ''
  AND parent NOT IN (SELECT company_id FROM company_relations WHERE company_id IS NOT NULL)
"""

CONFLICTING_COMPANY_ROWS_SQL = r"""
WITH v AS (SELECT DISTINCT company_id, name, parent FROM company_relations
           WHERE company_id IS NOT NULL)
SELECT company_id, count(*) AS versions,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE name IS NOT NULL),
                          CAST([] AS VARCHAR[]))) AS names,
       list_sort(coalesce(list(DISTINCT parent) FILTER (WHERE parent IS NOT NULL),
                          CAST([] AS VARCHAR[]))) AS parents
FROM v GROUP BY company_id HAVING count(*) > 1
"""

DUPLICATE_OWNERSHIP_ROWS_SQL = r"""
SELECT land_id, company_id, count(*) AS copies FROM land_ownership
GROUP BY land_id, company_id HAVING count(*) > 1
"""

UNKNOWN_OWNER_ROWS_SQL = r"""
SELECT company_id, count(*) AS rows, count(DISTINCT land_id) AS distinct_parcels
FROM land_ownership
WHERE company_id IS NULL OR company_id NOT IN (
    SELECT company_id FROM company_relations WHERE company_id IS NOT NULL)
GROUP BY company_id
"""

SHARED_PARCELS_SQL = r"""
SELECT land_id, count(DISTINCT company_id) AS owner_count,
       list_sort(list(DISTINCT company_id)) AS owners
FROM land_ownership WHERE land_id IS NOT NULL AND company_id IS NOT NULL
GROUP BY land_id HAVING count(DISTINCT company_id) > 1
"""

ID_VARIANTS_SQL = r"""
WITH ids AS (SELECT DISTINCT company_id FROM company_relations WHERE company_id IS NOT NULL),
src AS (SELECT 'parent' AS source, parent AS value FROM company_relations
        UNION ALL SELECT 'owner', company_id FROM land_ownership
        UNION ALL SELECT 'request', company_id FROM report_requests),
vals AS (SELECT source, value, count(*) AS rows FROM src
         WHERE value IS NOT NULL AND value NOT IN (SELECT company_id FROM ids)
         GROUP BY source, value)
SELECT v.source, v.value, i.company_id, v.rows
FROM vals v JOIN ids i
  ON upper(regexp_replace(i.company_id, '^\s+|\s+$', '', 'g'))
   = upper(regexp_replace(v.value, '^\s+|\s+$', '', 'g'))
"""

# --- change feed ----------------------------------------------------------------------

_WINNERS = r"""
ch AS (SELECT DISTINCT ON (change_id) * FROM relation_changes {where}),
win AS (SELECT company_id, lower(op) AS op, name, parent, changed_at, change_id
        FROM (SELECT *, row_number() OVER (PARTITION BY company_id
                                           ORDER BY changed_at DESC, change_id DESC) AS k
              FROM ch) WHERE k = 1),
merged AS (SELECT company_id, name, parent FROM (SELECT DISTINCT * FROM company_relations) b
           WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM win)
           UNION ALL
           SELECT company_id, name, parent FROM win WHERE op = 'upsert')
"""

APPLY_RELATION_CHANGES_SQL = "WITH" + _WINNERS.format(where="") + \
    "SELECT company_id, name, parent FROM merged"

RELATIONS_AS_OF_SQL = "WITH" + _WINNERS.format(
    where="WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'") + \
    "SELECT company_id, name, parent FROM merged"

RELATION_CHANGES_STREAM_SQL = "WITH" + _WINNERS.format(where="") + \
    "SELECT company_id, op, name, parent, changed_at, change_id FROM win"

CHANGE_COUNTS_BY_DAY_STREAM_SQL = r"""
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(op) AS op,
       count(DISTINCT change_id) AS changes
FROM relation_changes GROUP BY ALL
"""

HIERARCHY_AFTER_CHANGES_SQL = "WITH RECURSIVE" + _WINNERS.format(where="") + "," + \
    INDEX_CTES.replace("FROM company_relations WHERE company_id IS NOT NULL",
                       "FROM merged WHERE company_id IS NOT NULL") + \
    "SELECT root_id, company_id, depth, path FROM ix"

GROUP_LAND_MOVEMENTS_SQL = r"""
WITH before AS (SELECT DISTINCT i.root_id, o.land_id FROM (""" + HIERARCHY_INDEX_SQL + r""") i
                JOIN land_ownership o ON o.company_id = i.company_id WHERE o.land_id IS NOT NULL),
after AS (SELECT DISTINCT i.root_id, o.land_id FROM (""" + HIERARCHY_AFTER_CHANGES_SQL + r""") i
          JOIN land_ownership o ON o.company_id = i.company_id WHERE o.land_id IS NOT NULL)
SELECT coalesce(b.root_id, a.root_id) AS root_id, count(b.land_id) AS parcels_before,
       count(a.land_id) AS parcels_after, count(*) FILTER (WHERE b.land_id IS NULL) AS gained,
       count(*) FILTER (WHERE a.land_id IS NULL) AS lost
FROM before b FULL JOIN after a ON a.root_id = b.root_id AND a.land_id = b.land_id
GROUP BY 1 HAVING count(*) > least(count(a.land_id), count(b.land_id))
"""

RELATION_HISTORY_SQL = r"""
WITH ch AS (SELECT company_id, changed_at, lower(op) AS op, name, parent
            FROM (SELECT *, row_number() OVER (PARTITION BY company_id, changed_at
                                               ORDER BY change_id DESC) AS k
                  FROM relation_changes) WHERE k = 1),
nx AS (SELECT *, lead(changed_at) OVER (PARTITION BY company_id ORDER BY changed_at) AS valid_to FROM ch)
SELECT r.company_id, r.name, r.parent, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.valid_to
FROM (SELECT DISTINCT company_id, name, parent FROM company_relations) r
LEFT JOIN (SELECT company_id, min(changed_at) AS valid_to FROM ch GROUP BY company_id) f
  ON f.company_id = r.company_id
UNION ALL SELECT company_id, name, parent, changed_at, valid_to FROM nx WHERE op = 'upsert'
"""

# Every path to a top company, with the period in which all its links held.
_MEMBER_TIMES = r"""
h AS (""" + RELATION_HISTORY_SQL + r"""),
l AS (SELECT DISTINCT company_id, coalesce(parent, '') AS parent,
             coalesce(valid_from, TIMESTAMPTZ '-infinity') AS since, coalesce(valid_to, TIMESTAMPTZ 'infinity') AS until
      FROM h WHERE company_id IS NOT NULL),
w(root_id, company_id, path, since, until) AS (
    SELECT company_id, company_id, [company_id], since, until FROM l WHERE parent = ''
    UNION ALL
    SELECT w.root_id, l.company_id, list_append(w.path, l.company_id),
           greatest(w.since, l.since), least(w.until, l.until)
    FROM w JOIN l ON l.parent = w.company_id AND l.since < w.until AND w.since < l.until
    WHERE l.parent <> '' AND NOT list_contains(w.path, l.company_id))
"""

GROUP_MEMBERSHIP_PERIODS_SQL = "WITH RECURSIVE" + _MEMBER_TIMES + r""",
m AS (SELECT *, coalesce(since > max(until) OVER (PARTITION BY company_id, root_id ORDER BY since
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
      FROM w),
n AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY company_id, root_id ORDER BY since
                                                  ROWS UNBOUNDED PRECEDING) AS island FROM m)
SELECT company_id, root_id, CASE WHEN isfinite(min(since)) THEN min(since) END AS valid_from,
       CASE WHEN isfinite(max(until)) THEN max(until) END AS valid_to
FROM n GROUP BY company_id, root_id, island
"""

REQUESTS_AS_OF_SQL = "WITH RECURSIVE" + _MEMBER_TIMES + r"""
SELECT q.request_id, q.company_id, h.company_id IS NOT NULL AS existed, h.name, h.parent,
       list_sort((SELECT coalesce(array_agg(DISTINCT w.root_id), CAST([] AS VARCHAR[])) FROM w
        WHERE w.company_id = q.company_id AND w.since <= q.requested_at AND w.until > q.requested_at)) AS root_ids
FROM report_requests q
LEFT JOIN h ON h.company_id = q.company_id AND (h.valid_from IS NULL OR h.valid_from <= q.requested_at)
           AND (h.valid_to IS NULL OR h.valid_to > q.requested_at)
"""

# --- enriched table ---------------------------------------------------------------

_ENRICHED_SELECT = r"""
SELECT cd.company_id, cd.name, cd.description, g.root_id, n.hierarchical_structure
FROM cd LEFT JOIN (SELECT DISTINCT root_id, company_id FROM ix) g ON g.company_id = cd.company_id
LEFT JOIN nested n ON n.root_id = g.root_id
"""

ATTACH_HIERARCHY_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + \
    NESTED_CTES + _ENRICHED_SELECT

REBUILD_ENRICHED_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + "," + \
    NESTED_CTES + ", att AS (" + _ENRICHED_SELECT + r""")
SELECT company_id, name, description, hierarchical_structure FROM att
"""

REFRESH_ENRICHED_AFTER_CHANGES_SQL = "WITH RECURSIVE" + _WINNERS.format(where="") + "," + \
    (INDEX_CTES + "," + DESCRIPTION_CTES).replace("company_relations", "merged") + "," + \
    NESTED_CTES + ", att AS (" + _ENRICHED_SELECT + r""")
SELECT company_id, name, description, hierarchical_structure FROM att
"""

# Ids that miss one company only by case or outer blanks are replaced in both inputs.
_MENDED = r"""
ids AS (SELECT DISTINCT company_id, upper(regexp_replace(company_id, '^\s+|\s+$', '', 'g')) AS key
        FROM company_relations WHERE company_id IS NOT NULL),
sole AS (SELECT key, min(company_id) AS replacement FROM ids WHERE key <> '' GROUP BY key HAVING count(*) = 1),
fix AS (SELECT v.value, sole.replacement
        FROM (SELECT parent AS value FROM company_relations UNION SELECT company_id FROM land_ownership) v
        JOIN sole ON sole.key = upper(regexp_replace(v.value, '^\s+|\s+$', '', 'g'))
        WHERE v.value NOT IN (SELECT company_id FROM ids)),
used_relations AS (SELECT r.company_id, r.name, coalesce(f.replacement, r.parent) AS parent
                   FROM company_relations r LEFT JOIN fix f ON f.value = r.parent),
used_ownership AS (SELECT o.land_id, coalesce(f.replacement, o.company_id) AS company_id
                   FROM land_ownership o LEFT JOIN fix f ON f.value = o.company_id)
"""

# CSV inputs have no empty texts, only NULL.
_WITHOUT_EMPTY = r"""
used_relations AS (SELECT nullif(company_id, '') AS company_id, nullif(name, '') AS name,
                          nullif(parent, '') AS parent FROM company_relations),
used_ownership AS (SELECT nullif(land_id, '') AS land_id, nullif(company_id, '') AS company_id
                   FROM land_ownership)
"""

_ENRICHED_FROM_USED = "," + (INDEX_CTES + "," + DESCRIPTION_CTES).replace(
    "company_relations", "used_relations").replace("land_ownership", "used_ownership") + "," + \
    NESTED_CTES + ", att AS (" + _ENRICHED_SELECT + r""")
SELECT company_id, name, description, hierarchical_structure FROM att
"""

REBUILD_WITH_MENDED_IDS_SQL = "WITH RECURSIVE" + _MENDED + _ENRICHED_FROM_USED

REBUILD_FROM_CSV_SQL = "WITH RECURSIVE" + _WITHOUT_EMPTY + _ENRICHED_FROM_USED

_SERVING_SELECT = r"""
SELECT cd.company_id, cd.name, cd.parent, cd.parcel_count, cd.description,
       lo.root_id, lo.depth, lo.path, lo.is_leaf, lo.line_no
FROM cd LEFT JOIN lo ON lo.company_id = cd.company_id
"""

SERVING_TABLE_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + DESCRIPTION_CTES + _SERVING_SELECT

STALE_SERVING_CHECK_SQL = "WITH stored AS (" + SERVING_TABLE_SQL + "), newest AS (WITH RECURSIVE" + \
    _WINNERS.format(where="") + "," + (INDEX_CTES + "," + DESCRIPTION_CTES).replace(
        "company_relations", "merged") + _SERVING_SELECT + r"""),
differing AS ((SELECT * FROM stored EXCEPT SELECT * FROM newest)
              UNION ALL (SELECT * FROM newest EXCEPT SELECT * FROM stored))
SELECT DISTINCT company_id,
       CASE WHEN company_id NOT IN (SELECT company_id FROM stored WHERE company_id IS NOT NULL) THEN 'added'
            WHEN company_id NOT IN (SELECT company_id FROM newest WHERE company_id IS NOT NULL) THEN 'removed'
            ELSE 'changed' END AS status
FROM differing WHERE company_id IS NOT NULL
"""

STORED_TREE_EDGES_SQL = "WITH RECURSIVE" + INDEX_CTES + r"""
SELECT DISTINCT root_id, path[len(path) - 1] AS parent_id, company_id, depth
FROM ix WHERE depth >= 1
"""

# --- graph ----------------------------------------------------------------------------

WEAK_COMPONENTS_SQL = r"""
WITH RECURSIVE
ok AS (SELECT company_id, parent FROM company_relations
       WHERE company_id IS NOT NULL AND parent IS NOT NULL
         AND NOT regexp_full_match(parent, '\s*')),
und AS (SELECT company_id AS a, parent AS b FROM ok WHERE company_id <> parent
        UNION SELECT parent, company_id FROM ok WHERE company_id <> parent),
ids AS (SELECT DISTINCT company_id AS n FROM company_relations WHERE company_id IS NOT NULL),
reach(n, m) AS (SELECT n, n FROM ids
                UNION SELECT r.n, u.b FROM reach r JOIN und u ON u.a = r.m),
comp AS (SELECT n, min(m) AS component_id FROM reach GROUP BY n)
SELECT c.n AS company_id, c.component_id, s.component_size
FROM comp c JOIN (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1) s
USING (component_id)
"""

_LINK_REACH = r"""
links AS (SELECT DISTINCT company_id AS v, parent AS u FROM company_relations
          WHERE company_id IS NOT NULL AND parent IS NOT NULL),
reach(v, u) AS (SELECT v, u FROM links
                UNION SELECT r.v, l.u FROM reach r JOIN links l ON l.v = r.u)
"""

CYCLE_MEMBERS_SQL = "WITH RECURSIVE" + _LINK_REACH + r""",
loop AS (SELECT v FROM reach WHERE v = u),
mates AS (SELECT a.v, a.u FROM reach a JOIN reach b ON b.v = a.u AND b.u = a.v
          WHERE a.v IN (SELECT v FROM loop))
SELECT v AS company_id, min(u) AS cycle_id, count(DISTINCT u) AS cycle_size
FROM mates GROUP BY v
"""

UNREACHABLE_COMPANIES_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _LINK_REACH + r""",
ids AS (SELECT DISTINCT company_id FROM company_relations WHERE company_id IS NOT NULL),
un AS (SELECT company_id FROM ids WHERE company_id NOT IN (SELECT company_id FROM ix)),
loop AS (SELECT DISTINCT v FROM reach WHERE v = u),
missing AS (SELECT DISTINCT company_id FROM company_relations
            WHERE company_id IS NOT NULL AND parent IS NOT NULL AND trim(parent, ' ') <> ''
              AND parent NOT IN (SELECT company_id FROM ids)),
above AS (SELECT un.company_id, un.company_id AS a FROM un
          UNION SELECT un.company_id, r.u FROM un JOIN reach r ON r.v = un.company_id)
SELECT company_id,
       CASE WHEN bool_or(a IN (SELECT v FROM loop)) THEN 'cycle'
            WHEN bool_or(a IN (SELECT company_id FROM missing)) THEN 'missing_parent'
            ELSE 'blank_parent' END AS reason
FROM above GROUP BY company_id
"""

INTEGRITY_REPORT_SQL = "WITH RECURSIVE" + INDEX_CTES + "," + _LINK_REACH + r""",
ids AS (SELECT DISTINCT company_id FROM company_relations WHERE company_id IS NOT NULL),
loop AS (SELECT DISTINCT v FROM reach WHERE v = u),
conflicts AS (SELECT company_id FROM (SELECT DISTINCT company_id, name, parent
                                      FROM company_relations WHERE company_id IS NOT NULL)
              GROUP BY company_id HAVING count(*) > 1),
orphans AS (SELECT DISTINCT company_id, parent FROM company_relations
            WHERE company_id IS NOT NULL AND parent IS NOT NULL AND parent <> ''
              AND parent NOT IN (SELECT company_id FROM ids))
SELECT 'null_company_id' AS "check",
       (SELECT count(*) FROM company_relations WHERE company_id IS NULL) AS count
UNION ALL SELECT 'repeated_company_rows', (SELECT count(*) FROM company_relations)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_relations))
UNION ALL SELECT 'conflicting_company_ids', (SELECT count(*) FROM conflicts)
UNION ALL SELECT 'orphan_edges', (SELECT count(*) FROM orphans)
UNION ALL SELECT 'cycle_members', (SELECT count(*) FROM loop)
UNION ALL SELECT 'unreachable_companies',
    (SELECT count(*) FROM ids WHERE company_id NOT IN (SELECT company_id FROM ix))
UNION ALL SELECT 'null_owner_rows', (SELECT count(*) FROM land_ownership WHERE company_id IS NULL)
UNION ALL SELECT 'unknown_owner_rows', (SELECT count(*) FROM land_ownership
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM ids))
UNION ALL SELECT 'null_land_id_rows', (SELECT count(*) FROM land_ownership WHERE land_id IS NULL)
UNION ALL SELECT 'repeated_ownership_rows', (SELECT count(*) FROM land_ownership)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM land_ownership))
UNION ALL SELECT 'companies_without_land', (SELECT count(*) FROM ids
    WHERE company_id NOT IN (SELECT company_id FROM land_ownership WHERE company_id IS NOT NULL))
"""
