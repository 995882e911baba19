"""Ready-to-run jobs: each takes (spark, input_dir) and returns a DataFrame.

``input_dir`` holds the input tables as Parquet (``company_relations``,
``land_ownership``, ``relation_changes``, ``report_requests``,
``delivery_lines``).  Jobs that store tables write below the session's shared
checkpoint folder unless given an explicit output folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpforest.operators import analytics as A
from corpforest.operators import changes as C
from corpforest.operators import graph as G
from corpforest.operators import hierarchy as H
from corpforest.operators import names
from corpforest.operators import nested as N
from corpforest.operators import ownership as O
from corpforest.operators import quality as Q
from corpforest.operators import reports as R
from corpforest.operators import timeline as T
from corpforest.plans import enriched as E
from corpforest.session import materialize, shared_folder
from corpforest.sources import delivery as D
from corpforest.sources import store
from corpforest.sources import tables as S

OUTPUT_CONF = "spark.corpforest.output.dir"


def output_dir(spark: SparkSession, input_dir: str, name: str) -> str:
    """Where jobs over ``input_dir`` store and find a table.

    The folder lies below ``spark.corpforest.output.dir`` if that is set, else below the folder
    of ``spark.checkpoint.dir``, and is named after the input folder, so every input has tables of its own.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or f"{shared_folder(spark)}/tables"
    source = input_dir.rstrip("/")
    label = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return f"{base.rstrip('/')}/{label}/{name}"


class Prepared:
    """Shared intermediate results of one job run, built lazily and once."""

    def __init__(self, spark: SparkSession, input_dir: str, relations: DataFrame | None = None):
        self.spark = spark
        self.input_dir = input_dir
        self._relations = relations
        self._cache: dict[str, DataFrame] = {}

    def only(self, ids: DataFrame, groups: bool = True) -> Prepared:
        """The same job for the companies of ``ids`` (column ``company_id``) alone.

        With ``groups``, for all members of their groups.  Everything else is dropped before
        anything is ordered, counted or put into words.
        """
        part = Prepared(self.spark, self.input_dir)
        wanted = ids.select("company_id").distinct()
        if groups:
            roots = self.index.join(wanted, "company_id", "left_semi").select("root_id").distinct()
            part._cache["index"] = materialize(self.index.join(roots, "root_id", "left_semi"), "chosen_groups")
            wanted = part.index.select("company_id").distinct()
        part._cache["relations"] = self.relations.join(wanted, "company_id", "left_semi").select(
            self.relations.columns)
        part._cache["ownership"] = self.ownership.join(wanted, "company_id", "left_semi").select(
            self.ownership.columns)
        return part

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def relations(self) -> DataFrame:
        return self._get("relations", lambda: self._relations if self._relations is not None
                         else S.read_relations(self.spark, self.input_dir))

    @property
    def ownership(self) -> DataFrame:
        return self._get("ownership", lambda: S.read_ownership(self.spark, self.input_dir))

    @property
    def requests(self) -> DataFrame:
        return self._get("requests", lambda: S.read_requests(self.spark, self.input_dir))

    @property
    def index(self) -> DataFrame:
        return self._get("index", lambda: H.hierarchy_index(self.relations))

    @property
    def ordered(self) -> DataFrame:
        return self._get("ordered", lambda: H.ordered_index(self.index))

    @property
    def nested(self) -> DataFrame:
        return self._get("nested", lambda: N.nested_hierarchy(self.ordered))

    @property
    def counts(self) -> DataFrame:
        return self._get("counts", lambda: O.parcel_counts(self.ownership))

    @property
    def described(self) -> DataFrame:
        return self._get("described", lambda: O.describe(
            O.company_parcels(self.relations, self.counts)))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: R.tree_lines(
            self.ordered, O.report_descriptions(self.described)))

    @property
    def report(self) -> DataFrame:
        return self._get("report", lambda: R.tree_report(self.lines))


# --- hierarchy -------------------------------------------------------------

def hierarchy_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every top company expanded to all descendants: (root_id, company_id, depth, path)."""
    return Prepared(spark, input_dir).index.select(*H.INDEX_COLUMNS)


def root_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top-level companies: a row with a NULL or empty parent."""
    return H.root_companies(S.read_relations(spark, input_dir))


def children_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Direct subsidiaries of every requested company."""
    p = Prepared(spark, input_dir)
    return H.children_of(p.relations, p.requests)


def child_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sorted child ids per parent value."""
    return H.child_lists(S.read_relations(spark, input_dir))


def leaf_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every index row marked leaf or not."""
    return H.leaf_flags(Prepared(spark, input_dir).index).select(
        "root_id", "path", "company_id", "is_leaf")


def tree_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Depth-first line numbers of every group."""
    return H.tree_order(Prepared(spark, input_dir).index).select(
        "root_id", "line_no", "company_id", "depth")


def group_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every company of each top company's group."""
    return H.group_members(Prepared(spark, input_dir).index)


def descendant_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Children and descendants below each group position."""
    return H.descendant_counts(Prepared(spark, input_dir).index)


def subtree(spark: SparkSession, input_dir: str) -> DataFrame:
    """The part of a group at and below each requested company."""
    p = Prepared(spark, input_dir)
    return H.subtree(p.index, p.requests)


def ancestor_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chains of owners from the top company down to each requested company."""
    p = Prepared(spark, input_dir)
    return H.ancestor_chain(p.index, p.requests)


# --- nested text -------------------------------------------------------------

def nested_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each group as one nested dictionary text."""
    return Prepared(spark, input_dir).nested


def member_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every group member with its whole group's nested text."""
    p = Prepared(spark, input_dir)
    return N.member_hierarchy(H.group_members(p.index), p.nested)


def subtree_nested(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nested text below each requested company."""
    p = Prepared(spark, input_dir)
    return N.subtree_nested(p.only(p.requests).ordered, p.requests)


def hierarchy_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nested group text for each requested company."""
    p = Prepared(spark, input_dir)
    part = p.only(p.requests)
    return R.hierarchy_lookup(part.index, part.nested, p.requests)


# --- ownership and descriptions -------------------------------------------

def project_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The relations input with the renamed id column."""
    return S.project_inputs(S.read_relations(spark, input_dir))


def parcel_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ownership rows per owner value."""
    return O.parcel_counts(S.read_ownership(spark, input_dir))


def ownership_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each owner's count as label text."""
    return O.ownership_label(O.parcel_counts(S.read_ownership(spark, input_dir)))


def company_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies with their parcel counts, NULL when they own nothing."""
    p = Prepared(spark, input_dir)
    return O.company_parcels(p.relations, p.counts)


def company_description(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies with their description text."""
    return Prepared(spark, input_dir).described


def description_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Descriptions of the requested companies."""
    p = Prepared(spark, input_dir)
    return R.description_lookup(p.only(p.requests, groups=False).described, p.requests)


# --- reports -------------------------------------------------------------------

def tree_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report lines of every group."""
    return Prepared(spark, input_dir).report


def _requested(p: Prepared, company_id: str | None) -> DataFrame:
    """The company a report is about (``requested_id``): by default the owner with the most parcel rows."""
    if company_id is None:
        company_id = getattr(R.most_landed_owner(p.ownership).first(), "requested_id", None)
    return p.spark.createDataFrame([(company_id,)], "requested_id string")


def company_tree(spark: SparkSession, input_dir: str, company_id: str | None = None) -> DataFrame:
    """Group report of one company; by default the owner with the most parcel rows."""
    p = Prepared(spark, input_dir)
    requested = _requested(p, company_id)
    part = p.only(requested.withColumnRenamed("requested_id", "company_id"))
    return R.company_tree(part.report, part.index, requested)


def branch_report(spark: SparkSession, input_dir: str, company_id: str | None = None,
                  from_root: bool = False, indent: int = 0) -> DataFrame:
    """Report of one company and all below it, or with ``from_root`` of its whole group.

    Every line gets ``indent`` extra branch marks; line numbers are those of the group's full report.
    """
    p = Prepared(spark, input_dir)
    request = _requested(p, company_id).select(
        F.lit(0).alias("request_id"), F.col("requested_id").alias("company_id"),
        F.lit(from_root).alias("from_root"), F.lit(indent).alias("indent"))
    answers = R.report_batch(p.only(request).lines, request)
    return answers.join(request.select("request_id", F.col("company_id").alias("requested_id")), "request_id").select(
        "requested_id", "root_id", "line_no", "company_id", "line")


def report_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Answers to every report request."""
    p = Prepared(spark, input_dir)
    return R.report_batch(p.lines, p.requests)


def request_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status and line count of every report request."""
    p = Prepared(spark, input_dir)
    return R.request_outcomes(p.relations, p.index, p.requests)


def rebuild_and_report(spark: SparkSession, input_dir: str,
                       company_id: str | None = None) -> DataFrame:
    """Rebuild and store the enriched table, then report one company's group."""
    p = Prepared(spark, input_dir)
    out = output_dir(spark, input_dir, "enriched_store")
    E.store_enriched(p.relations, p.ownership, out)
    return E.served_report(store.read_latest_parquet(spark, f"{out}/serving"), _requested(p, company_id))


# --- analytics -----------------------------------------------------------------

def group_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Size, depth, leaves and land of every group."""
    p = Prepared(spark, input_dir)
    return A.group_summary(p.index, p.ownership)


def conglomerate_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land of the largest group by the depth of the members that hold it."""
    p = Prepared(spark, input_dir)
    return A.conglomerate_exposure(p.index, p.ownership)


def group_parcel_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Own and subtree parcel rows of every group position."""
    p = Prepared(spark, input_dir)
    return A.group_parcel_totals(p.index, p.ownership)


def top_landholding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty groups holding the most distinct parcels."""
    p = Prepared(spark, input_dir)
    return A.top_landholding_groups(A.group_summary(p.index, p.ownership))


def parcel_controlling_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups controlling each parcel through a member."""
    p = Prepared(spark, input_dir)
    return A.parcel_controlling_groups(p.index, p.ownership)


def cross_group_shared_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parcels held across groups or independent owners."""
    p = Prepared(spark, input_dir)
    return A.cross_group_shared_parcels(p.index, p.ownership)


def joint_landholding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups and independent owners that hold parcels together."""
    p = Prepared(spark, input_dir)
    return A.joint_landholding_groups(p.index, p.ownership)


def group_control_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chains of owners of every parcel, from the controlling top company down to the direct owner."""
    p = Prepared(spark, input_dir)
    return A.group_control_chain(p.ordered, p.ownership)


def group_land_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups that gain or lose parcels through the change feed."""
    p = Prepared(spark, input_dir)
    return A.group_land_movements(p.index, H.hierarchy_index(_merged_relations(spark, input_dir)), p.ownership)


def depth_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group positions and companies per depth."""
    return A.depth_histogram(Prepared(spark, input_dir).index)


def approx_distinct_parcels_per_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch estimate of distinct parcels per group."""
    p = Prepared(spark, input_dir)
    return A.approx_distinct_parcels_per_group(p.index, p.ownership)


def approx_group_size_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate percentiles of group sizes."""
    return A.approx_group_size_percentiles(Prepared(spark, input_dir).index)


# --- graph and data quality ------------------------------------------------------

def weak_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Connected clusters of companies over parent links in either direction."""
    return G.weak_components(S.read_relations(spark, input_dir))


def cycle_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies caught in ownership loops."""
    return G.cycle_members(S.read_relations(spark, input_dir))


def unreachable_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies in no group, with the reason."""
    p = Prepared(spark, input_dir)
    return G.unreachable_companies(p.relations, p.index)


def orphan_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Company rows whose parent names no company."""
    return Q.orphan_companies(S.read_relations(spark, input_dir))


def conflicting_company_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Company ids delivered with disagreeing records."""
    return Q.conflicting_company_rows(S.read_relations(spark, input_dir))


def duplicate_ownership_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ownership records delivered more than once."""
    return Q.duplicate_ownership_rows(S.read_ownership(spark, input_dir))


def unknown_owner_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ownership rows whose owner is NULL or names no company."""
    p = Prepared(spark, input_dir)
    return Q.unknown_owner_rows(p.relations, p.ownership)


def shared_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parcels recorded under several owners."""
    return Q.shared_parcels(S.read_ownership(spark, input_dir))


def id_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ids matching a company only after trimming blanks and ignoring case."""
    p = Prepared(spark, input_dir)
    return Q.id_variants(p.relations, p.ownership, p.requests)


def similar_company_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Company names that are equal or at most two edits apart."""
    return names.similar_names(S.read_relations(spark, input_dir))


def integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts of every kind of dirty input."""
    p = Prepared(spark, input_dir)
    cycles = G.cycle_members(p.relations)
    unreachable = G.unreachable_companies(p.relations, p.index)
    return Q.integrity_counts(p.relations, p.ownership, cycles, unreachable)


# --- change feed -------------------------------------------------------------------

def apply_relation_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the change feed into the relations and store the merged relations."""
    rel = S.read_relations(spark, input_dir)
    merged = C.apply_changes(rel, S.read_changes(spark, input_dir))
    path = store.publish_parquet(merged, output_dir(spark, input_dir, "relations"))
    return spark.read.schema(S.RELATIONS_SCHEMA).parquet(path)


def relations_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """The relations as they stood at the default moment."""
    return C.relations_as_of(S.read_relations(spark, input_dir), S.read_changes(spark, input_dir))


def relation_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every name and parent of each company with the period in which they held."""
    return C.relation_history(S.read_relations(spark, input_dir), S.read_changes(spark, input_dir))


def group_membership_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """From when to when each company was in each group."""
    return T.group_membership_periods(S.read_relations(spark, input_dir), S.read_changes(spark, input_dir))


def requests_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """The record and groups of every requested company at the time of the request."""
    return T.requests_as_of(S.read_relations(spark, input_dir), S.read_changes(spark, input_dir),
                            S.read_requests(spark, input_dir))


def _merged_relations(spark: SparkSession, input_dir: str) -> DataFrame:
    return apply_relation_changes(spark, input_dir)


def hierarchy_after_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The hierarchy index over the merged relations."""
    return H.hierarchy_index(_merged_relations(spark, input_dir)).select(*H.INDEX_COLUMNS)


def membership_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies whose groups change with the change feed."""
    p = Prepared(spark, input_dir)
    after = H.hierarchy_index(_merged_relations(spark, input_dir))
    return C.membership_changes(p.index, after)


def refresh_enriched_after_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild and store the enriched table from the merged relations."""
    merged = _merged_relations(spark, input_dir)
    return E.rebuild_enriched(merged, S.read_ownership(spark, input_dir),
                              output_dir(spark, input_dir, "enriched_store"))


# --- delivered files -------------------------------------------------------------------

def _strict_scan(spark: SparkSession, input_dir: str, prefix: str) -> DataFrame:
    """Records of the well-formed files; each rejected file is stored with its first bad line."""
    records, rejected = D.strict_scan(S.read_delivery_lines(spark, input_dir), prefix)
    store.publish_parquet(rejected, output_dir(spark, input_dir, f"{prefix}rejected"))
    return records


def relations_csv_scan_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records of the well-formed delivered relations files; stores the rejected files."""
    return _strict_scan(spark, input_dir, D.RELATIONS_PREFIX)


def ownership_csv_scan_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records of the well-formed delivered ownership files; stores the rejected files."""
    return _strict_scan(spark, input_dir, D.OWNERSHIP_PREFIX)


def delivery_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load every delivered file leniently; store records and quarantine; return the quarantine."""
    relations, ownership, quarantine = D.lenient_load(S.read_delivery_lines(spark, input_dir))
    out = output_dir(spark, input_dir, "delivery")
    store.publish_parquet(relations, f"{out}/company_relations")
    store.publish_parquet(ownership, f"{out}/land_ownership")
    path = store.publish_parquet(quarantine, f"{out}/quarantine")
    return spark.read.parquet(path)


def delivery_file_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Header, record and malformed-line check of every delivered file."""
    return D.file_report(S.read_delivery_lines(spark, input_dir))


def delivery_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the accepted delivered files into both inputs and store the enriched table anew.

    The merged inputs and the files not accepted are stored too.  Each run starts from the given
    inputs and all delivered files, so a rerun merges no file twice.
    """
    lines = S.read_delivery_lines(spark, input_dir)
    out = output_dir(spark, input_dir, "delivery_refresh")
    report = spark.read.parquet(store.publish_parquet(D.file_report(lines), f"{out}/files"))
    store.publish_parquet(report.where("not accepted"), f"{out}/not_accepted")
    accepted = report.where("accepted").select("file_name")
    companies, parcels = (D.strict_scan(lines, prefix)[0].join(accepted, "file_name", "left_semi")
                          for prefix in (D.RELATIONS_PREFIX, D.OWNERSHIP_PREFIX))
    merged = C.merge_deliveries(S.read_relations(spark, input_dir), S.read_ownership(spark, input_dir),
                                companies, parcels)
    relations, ownership = (spark.read.parquet(store.publish_parquet(table, f"{out}/{name}"))
                            for table, name in zip(merged, (S.RELATIONS, S.OWNERSHIP)))
    return E.rebuild_enriched(relations, ownership, output_dir(spark, input_dir, "enriched_store"))


# --- enriched table ---------------------------------------------------------------------

def attach_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Described companies with the nested text of each group holding them."""
    p = Prepared(spark, input_dir)
    return E.attach_hierarchy(p.described, p.index, p.nested)


def rebuild_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full rebuild: store and return the enriched table."""
    p = Prepared(spark, input_dir)
    return E.rebuild_enriched(p.relations, p.ownership, output_dir(spark, input_dir, "enriched_store"))


def rebuild_with_mended_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild with parent and owner ids corrected that miss a company only by case or outer blanks.

    Every corrected value is stored with its source and replacement.
    """
    p = Prepared(spark, input_dir)
    fixes = spark.read.parquet(store.publish_parquet(
        Q.id_corrections(p.relations, p.ownership), output_dir(spark, input_dir, "id_corrections")))
    return E.rebuild_enriched(Q.with_corrections(p.relations, "parent", fixes, "parent"),
                              Q.with_corrections(p.ownership, "company_id", fixes, "owner"),
                              output_dir(spark, input_dir, "enriched_store"))


def rebuild_from_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild from headed CSV inputs and write the enriched table as headed CSV.

    ``input_dir`` holds ``company_relations.csv`` and ``land_ownership.csv``, each a file or a folder
    of files.  An empty field is NULL, quoted or not.  A record with too few or too many fields
    is an error.
    """
    relations = S.read_csv_input(spark, input_dir, S.RELATIONS, S.RELATIONS_SCHEMA)
    ownership = S.read_csv_input(spark, input_dir, S.OWNERSHIP, S.OWNERSHIP_SCHEMA)
    out = output_dir(spark, input_dir, "enriched_store")
    return E.export_csv(E.rebuild_enriched(relations, ownership, out), f"{out}/csv")


def serving_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store and return the per-company serving rows."""
    p = Prepared(spark, input_dir)
    rows = E.serving_rows(O.company_parcels(p.relations, p.counts), p.ordered)
    path = store.publish_parquet(rows, output_dir(spark, input_dir, "serving"))
    return spark.read.parquet(path)


def stale_serving_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Companies whose stored serving rows differ from those after the change feed.

    Reads the table that ``serving_table`` stored and leaves it as it is.  When it and the newest input
    file were written, and whether it is the older one, is stored as ``serving_age``.
    """
    stored = store.read_latest_parquet(spark, output_dir(spark, input_dir, "serving"))
    store.publish_parquet(store.compare_age(stored, [S.read_table(spark, input_dir, name) for name in (
        S.RELATIONS, S.OWNERSHIP, S.CHANGES)]), output_dir(spark, input_dir, "serving_age"))
    p = Prepared(spark, input_dir, _merged_relations(spark, input_dir))
    return E.serving_differences(stored, E.serving_rows(O.company_parcels(p.relations, p.counts), p.ordered))


def csv_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the enriched rows as headed CSV and read them back."""
    p = Prepared(spark, input_dir)
    out = output_dir(spark, input_dir, "enriched_store")
    enriched = E.rebuild_enriched(p.relations, p.ownership, out)
    return E.export_csv(enriched, f"{out}/csv")


def enriched_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """The enriched table that ``rebuild_enriched`` stored for this input; an error if it did not."""
    return _stored_enriched(spark, input_dir).rows


def _stored_enriched(spark: SparkSession, input_dir: str) -> E.Enriched:
    return E.read_enriched(spark, output_dir(spark, input_dir, "enriched_store"))


def lookup_report(spark: SparkSession, input_dir: str, company_id: str | None = None) -> DataFrame:
    """Report of one company from the stored enriched table alone, without a rebuild.

    Without ``company_id``, ownership is read to find the owner of the most land.
    """
    requested = (R.most_landed_owner(S.read_ownership(spark, input_dir)) if company_id is None
                 else spark.createDataFrame([(company_id,)], "requested_id string"))
    return E.lookup_report(_stored_enriched(spark, input_dir), requested)


def stored_tree_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Links read back from the stored nested texts."""
    return E.stored_tree_edges(_stored_enriched(spark, input_dir))
