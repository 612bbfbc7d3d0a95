"""DuckDB SQL equivalents of the engagement jobs."""

from tallyard.plans.clicks.sql import week_start_sql
from tallyard.plans.snapshots.sql import ACCOUNTS_CTES

COHORTS_CTES = f"""
{ACCOUNTS_CTES},
newcomers as (
    select user_id, {week_start_sql("created_at")} signup_week
    from accounts where created_at >= '2024-03-31'
),
user_weeks as (
    select user_id, {week_start_sql("event_date")} event_week, max(created_at) >= '2024-03-31' recent
    from event_rollup_table where user_id is not null and event_date is not null group by all
),
cohort_weeks as (
    select newcomers.*, week_num::int week_num, event_week, recent
    from newcomers cross join range(13) numbers(week_num) left join user_weeks
        on user_weeks.user_id = newcomers.user_id and event_week = signup_week + 7 * week_num::int
),
retention_cells as (
    select signup_week, week_num, count(*) cohort_size, count(*) filter (recent) active_users
    from cohort_weeks group by all
)"""

_WEEK_COLUMNS = ", ".join(f"percents[{n + 1}] active_week_{n}" for n in range(13))

WEEKLY_RETENTION = f"""
with {COHORTS_CTES}
select signup_week, cohort_size, {_WEEK_COLUMNS}
from (
    select signup_week, cohort_size, list(
        ((20000 * active_users + cohort_size) // (2 * cohort_size)) / 100 order by week_num
    ) percents
    from retention_cells group by all
) order by signup_week
"""

COHORT_ACTIVITY = f"""
with {COHORTS_CTES}
select user_id, signup_week, event_week, ((event_week - signup_week) // 7)::int event_week_num
from newcomers left join (from user_weeks where recent) using (user_id)
"""

RETENTION_BY_PLAN = f"""
with {COHORTS_CTES},
first_plans as (
    select distinct on (actor_id) actor_id user_id, plan first_plan
    from records join hosted_databases on id = billable_id order by updated_at, billing_id
)
select signup_week, first_plan, week_num, count(*) cohort_size, count(event_week) active_users,
    100 * count(event_week) / count(*) active_pct
from cohort_weeks left join first_plans using (user_id) group by all
"""

ROLLING_ACTIVE_USERS = f"""
with {ACCOUNTS_CTES}
select day, count(distinct user_id) filter (event_date = day) active_1d,
    count(distinct user_id) filter (event_date > day - 7) active_7d,
    count(distinct user_id) active_28d, active_1d / nullif(active_28d, 0) stickiness
from period left join (from event_rollup_table anti join staff using (user_id))
    on event_date between day - 27 and day
group by day
"""

GROWTH_ACCOUNTING = f"""
with {COHORTS_CTES},
weeks as (
    select unnest(generate_series(min(event_week), max(event_week), interval 7 day))::date
        week_start
    from user_weeks
),
standing as (
    select week_start, bool_or(event_week = week_start) here,
        bool_or(event_week = week_start - 7) last_week, bool_or(event_week < week_start) ever
    from weeks, user_weeks group by week_start, user_id
)
select week_start, count(*) filter (here) active_users,
    count(*) filter (here and not ever) new_users,
    count(*) filter (here and last_week) retained_users,
    count(*) filter (here and ever and not last_week) returning_users,
    count(*) filter (last_week and not here) lost_users
from standing group by week_start
"""

ACTIVATION_FUNNEL = f"""
with {ACCOUNTS_CTES},
waits as (
    select *, (
        select min(date_diff('microsecond', a.created_at, d.created_at)) / 3600e6
        from hosted_databases d
        where actor_id = user_id and d.created_at >= a.created_at and confirmed_at is not null
    ) waited
    from accounts a where created_at is not null and is_staff is not true
)
select {week_start_sql("created_at")} signup_week, count(*) signups, count(confirmed_at) confirmed,
    count(waited) activated, median(waited) median_hours
from waits group by all
"""

ACTIONS_BY_PLAN = f"""
with {ACCOUNTS_CTES},
attributed as (
    select *, (
        select plan from records join hosted_databases on id = billable_id
        where actor_id = user_id and updated_at::date <= event_date
        order by updated_at desc, billing_id desc limit 1
    ) plan
    from (select distinct * from event_rollup_table)
    where user_id is not null and event_date is not null
)
select {week_start_sql("event_date")} event_week, plan, count(*) actions,
    count(distinct user_id) active_users
from attributed group by all
"""
