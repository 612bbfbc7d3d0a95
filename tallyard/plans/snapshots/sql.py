"""DuckDB SQL equivalents of the snapshot job outputs."""

ACCOUNTS_CTES = """
accounts as (select distinct * from app_user),
staff as (select user_id from accounts where is_staff),
records as (
    select distinct * from billing
    where billable_type = 'Database' and billable_id is not null and updated_at is not null
),
period as (select (date '2024-01-01' + n::int) as day from range(182) days(n))"""

_BILLED_CTES = f"""
with {ACCOUNTS_CTES},
billed as (
    select distinct date '2024-06-30' as day, id, plan, state, deleted_at is null undeleted
    from hosted_databases join billing on billable_id = id and billable_type = 'Database'
    where actor_id not in (from staff)
)"""

SNAPSHOT_ACTIVE_DB_STATES = f"""{_BILLED_CTES}
select day, plan, state, count(*) filter (undeleted and state = 'ready') total_active_databases
from billed group by day, plan, state
"""

SNAPSHOT_DATABASES = f"""{_BILLED_CTES}
select day, plan, count(*) filter (undeleted and state = 'ready') total_active_databases,
    count(*) filter (undeleted) total_non_deleted_databases, count(*) total_databases
from billed group by day, plan
"""

SNAPSHOT_USERS = f"""
with {ACCOUNTS_CTES}
select date '2024-06-30' as day,
    count(confirmed_at) filter (deleted_at is null) total_confirmed_users,
    count(*) - count(deleted_at) total_non_deleted_users, count(*) total_users
from accounts where is_staff is not true having count(*) > 0
"""

_SNAPSHOT_RUN_TEMPLATE = """(
    with visible as (
        select distinct * from app_user where coalesce(created_at::date <= date '{day}', true)
    ),
    members as (
        select distinct snapshot_name, plan, if(snapshot_name = 'db_states', state, null) state, id,
            deleted_at, hosted_databases.state = 'ready' working
        from hosted_databases join billing on billable_id = id and billable_type = 'Database',
            (values ('db_states'), ('databases')) kinds(snapshot_name)
        where coalesce(created_at::date <= date '{day}', true) and synced_at::date <= date '{day}'
            and actor_id not in (select user_id from visible where is_staff)
        union all
        select 'users', null, null, user_id, deleted_at, confirmed_at::date <= date '{day}'
        from visible where is_staff is not true
    )
    select snapshot_name, date '{day}' as day, plan, state,
        count(*) filter (undeleted and working) active,
        if(snapshot_name = 'db_states', null, count(*) filter (undeleted)) non_deleted,
        if(snapshot_name = 'db_states', null, count(*)) total
    from (select *, coalesce(deleted_at::date > date '{day}', true) undeleted from members)
    group by snapshot_name, plan, state
)"""

METRIC_SNAPSHOTS_RUN = " union all ".join(
    _SNAPSHOT_RUN_TEMPLATE.format(day=day)
    for day in ("2024-06-28", "2024-06-29", "2024-06-30")
)

USER_SNAPSHOT_BACKFILL = f"""
with {ACCOUNTS_CTES},
existing as (
    select day, user_id, confirmed_at::date <= day confirmed,
        coalesce(deleted_at::date > day, true) undeleted
    from period left join accounts
        on is_staff is not true and coalesce(created_at::date <= day, true)
)
select day, count(user_id) filter (undeleted and confirmed) total_confirmed_users,
    count(user_id) filter (undeleted) total_non_deleted_users, count(user_id) total_users
from existing group by day
"""

DATABASE_SNAPSHOT_BACKFILL = f"""
with {ACCOUNTS_CTES},
in_force as (
    select distinct on (day, id) day, plan, coalesce(deleted_at::date > day, true) undeleted
    from hosted_databases join records on billable_id = id join period on updated_at::date <= day
    where actor_id is not null and actor_id not in (from staff)
    order by updated_at desc, billing_id desc
)
select day, plan, count(*) filter (undeleted) total_non_deleted_databases, count(*) total_databases
from in_force group by day, plan
"""

PLAN_HISTORY_SNAPSHOT = f"""
with {ACCOUNTS_CTES},
extracts as (
    select distinct on (billable_id, run) *, date_trunc('month', synced_at) run
    from records order by updated_at desc, billing_id desc
),
versions as (
    from extracts qualify coalesce(updated_at > max(updated_at) over (
        partition by billable_id order by run rows between unbounded preceding and 1 preceding
    ), true)
)
select billable_id, updated_at valid_from,
    lead(updated_at) over (partition by billable_id order by updated_at) valid_to, plan
from versions
"""

PLAN_TRANSITIONS = f"""
with {ACCOUNTS_CTES},
runs as (
    from records where plan is not null
    qualify plan is distinct from
        lag(plan) over (partition by billable_id order by updated_at, billing_id)
),
steps as (
    select *, lag(plan) over in_order from_plan, lag(updated_at) over in_order since
    from runs window in_order as (partition by billable_id order by updated_at, billing_id)
)
select date_trunc('month', updated_at)::date change_month, from_plan, plan to_plan,
    count(*) changes, count(distinct billable_id) changed_databases,
    avg(date_diff('microsecond', since, updated_at) / 86400e6) mean_days_on_plan
from steps where from_plan is not null group by all
"""

SNAPSHOT_EXCLUSION_AUDIT = f"""
with {ACCOUNTS_CTES},
billed as (
    select billable_id id, count(distinct [plan]) plans
    from billing where billable_type = 'Database' group by all
)
select case
        when actor_id is null and exists (from staff) then 'no_owner'
        when actor_id in (from staff) then 'staff'
        when plans is null then 'unbilled'
        when plans > 1 then 'several_plans'
        else 'one_plan' end outcome,
    count(*) total_databases,
    count(*) filter (deleted_at is null and state = 'ready') total_active_databases
from hosted_databases left join billed using (id) group by outcome
"""
