"""DuckDB SQL equivalents of the source data quality checks."""

from tallyard.plans.quality.keys import KEY_CHECKS

SOURCE_KEY_CHECKS = " union all ".join(f"""
    select '{check.name}' check_name, count(*) checked_rows, count(*) - count(used) null_rows,
        count(used) filter (not found) dangling_rows,
        count(distinct used) filter (not found) dangling_ids, dangling_rows = 0 passed
    from (
        select child.{check.column} used, exists (
            from {check.parent} parent where parent.{check.parent_column} = child.{check.column}
        ) found
        from {check.table} child where {check.condition}
    )""" for check in KEY_CHECKS)
