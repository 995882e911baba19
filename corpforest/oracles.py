"""Reference SQL per query name, for checking the Spark jobs against DuckDB."""

from __future__ import annotations

from corpforest.operators import reference_sql as Q


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables registered as views."""
    return {
        "hierarchy_index": Q.HIERARCHY_INDEX_SQL,
        "root_companies": Q.ROOT_COMPANIES_SQL,
        "children_of": Q.CHILDREN_OF_SQL,
        "child_lists": Q.CHILD_LISTS_SQL,
        "leaf_flags": Q.LEAF_FLAGS_SQL,
        "tree_order": Q.TREE_ORDER_SQL,
        "group_members": Q.GROUP_MEMBERS_SQL,
        "nested_hierarchy": Q.NESTED_HIERARCHY_SQL,
        "member_hierarchy": Q.MEMBER_HIERARCHY_SQL,
        "subtree": Q.SUBTREE_SQL,
        "ancestor_chain": Q.ANCESTOR_CHAIN_SQL,
        "descendant_counts": Q.DESCENDANT_COUNTS_SQL,
        "parcel_counts": Q.PARCEL_COUNTS_SQL,
        "ownership_label": Q.OWNERSHIP_LABEL_SQL,
        "project_inputs": Q.PROJECT_INPUTS_SQL,
        "company_parcels": Q.COMPANY_PARCELS_SQL,
        "company_description": Q.COMPANY_DESCRIPTION_SQL,
        "description_lookup": Q.DESCRIPTION_LOOKUP_SQL,
        "tree_report": Q.TREE_REPORT_SQL,
        "company_tree": Q.COMPANY_TREE_SQL,
        "rebuild_and_report": Q.COMPANY_TREE_SQL,
        "lookup_report": Q.COMPANY_TREE_SQL,
        "report_batch": Q.REPORT_BATCH_SQL,
        "hierarchy_lookup": Q.HIERARCHY_LOOKUP_SQL,
        "request_outcomes": Q.REQUEST_OUTCOMES_SQL,
        "group_summary": Q.GROUP_SUMMARY_SQL,
        "group_parcel_totals": Q.GROUP_PARCEL_TOTALS_SQL,
        "top_landholding_groups": Q.TOP_LANDHOLDING_GROUPS_SQL,
        "parcel_controlling_groups": Q.PARCEL_CONTROLLING_GROUPS_SQL,
        "cross_group_shared_parcels": Q.CROSS_GROUP_SHARED_PARCELS_SQL,
        "joint_landholding_groups": Q.JOINT_LANDHOLDING_GROUPS_SQL,
        "group_control_chain": Q.GROUP_CONTROL_CHAIN_SQL,
        "group_land_movements": Q.GROUP_LAND_MOVEMENTS_SQL,
        "depth_histogram": Q.DEPTH_HISTOGRAM_SQL,
        "orphan_companies": Q.ORPHAN_COMPANIES_SQL,
        "conflicting_company_rows": Q.CONFLICTING_COMPANY_ROWS_SQL,
        "duplicate_ownership_rows": Q.DUPLICATE_OWNERSHIP_ROWS_SQL,
        "unknown_owner_rows": Q.UNKNOWN_OWNER_ROWS_SQL,
        "shared_parcels": Q.SHARED_PARCELS_SQL,
        "id_variants": Q.ID_VARIANTS_SQL,
        "apply_relation_changes": Q.APPLY_RELATION_CHANGES_SQL,
        "relations_as_of": Q.RELATIONS_AS_OF_SQL,
        "relation_history": Q.RELATION_HISTORY_SQL,
        "group_membership_periods": Q.GROUP_MEMBERSHIP_PERIODS_SQL,
        "requests_as_of": Q.REQUESTS_AS_OF_SQL,
        "hierarchy_after_changes": Q.HIERARCHY_AFTER_CHANGES_SQL,
        "attach_hierarchy": Q.ATTACH_HIERARCHY_SQL,
        "rebuild_enriched": Q.REBUILD_ENRICHED_SQL,
        "enriched_reload": Q.REBUILD_ENRICHED_SQL,
        "csv_export": Q.REBUILD_ENRICHED_SQL,
        "refresh_enriched_after_changes": Q.REFRESH_ENRICHED_AFTER_CHANGES_SQL,
        "rebuild_with_mended_ids": Q.REBUILD_WITH_MENDED_IDS_SQL,
        "rebuild_from_csv": Q.REBUILD_FROM_CSV_SQL,
        "stale_serving_check": Q.STALE_SERVING_CHECK_SQL,
        "serving_table": Q.SERVING_TABLE_SQL,
        "stored_tree_edges": Q.STORED_TREE_EDGES_SQL,
        "weak_components": Q.WEAK_COMPONENTS_SQL,
        "cycle_members": Q.CYCLE_MEMBERS_SQL,
        "unreachable_companies": Q.UNREACHABLE_COMPANIES_SQL,
        "integrity_report": Q.INTEGRITY_REPORT_SQL,
    }
