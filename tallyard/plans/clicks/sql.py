"""DuckDB SQL equivalents of the clickstream jobs."""

CLICKS_CTE = """
clicks as (
    select *, event_timestamp::date event_day,
        case when json_valid(event_details) then
            case when json_type(event_details) = 'OBJECT' then event_details end end payload,
        payload ->> '$.event' as event, payload ->> '$.recipe_id' as recipe_id
    from website_activity
)"""

# Deduplicated events and their daily session metrics, for the clicks rows matching `condition`.
EVENTS_AND_SESSIONS_CTES = """
click_events as (
    select distinct event_id, session_id, user_id, event_timestamp, event, recipe_id, event_day
    from clicks where {condition}
),
day_sessions as (
    select event_day, session_id, min(event_timestamp) session_start,
        max(event_timestamp) session_end,
        date_diff('second', date_trunc('second', session_start), date_trunc('second', session_end))
            session_length_in_seconds,
        nullif(count(*) filter (event = 'search'), 0) num_search_events,
        nullif(count(*) filter (event = 'view_recipe'), 0) num_recipe_views
    from click_events group by event_day, session_id
)"""

_EVENTS_CTES = f"{CLICKS_CTE}, {EVENTS_AND_SESSIONS_CTES.format(condition='event_timestamp is not null')}"

_TRANSITIONS_CTES = f"""
{CLICKS_CTE},
session_views as (
    select distinct session_id, event_timestamp, event_id, recipe_id from clicks
    where event = 'view_recipe'
        and session_id is not null and event_timestamp is not null and recipe_id is not null
),
recipe_moves as (
    select recipe_id, next_recipe_id, count(*) moves,
        count(*) / sum(count(*)) over (partition by recipe_id) move_share
    from (
        select recipe_id, lead(recipe_id) over (
            partition by session_id order by event_timestamp, event_id, recipe_id) next_recipe_id
        from session_views
    ) where recipe_id <> next_recipe_id group by recipe_id, next_recipe_id
)"""


def week_start_sql(date_expr: str) -> str:
    """Return a SQL expression for the week start (Sunday) of a date or timestamp."""
    return f"({date_expr}::date - dayofweek({date_expr})::int)"


UNPACK_EVENTS = f"""
with {CLICKS_CTE}
select event_id, session_id, user_id, event_timestamp, event, recipe_id, count(*) deliveries
from clicks group by all
"""

SESSION_METRICS = f"with {_EVENTS_CTES} from day_sessions"

DAILY_EVENT_ROLLUP = f"""
with {_EVENTS_CTES},
leaders as (
    select distinct on (event_day) event_day, recipe_id top_recipe_id
    from click_events where recipe_id is not null
    group by event_day, recipe_id order by count(*) desc, recipe_id
)
select event_day, count(session_id) num_unique_sessions,
    ((200 * sum(session_length_in_seconds) + count(*)) // (2 * count(*))) / 100 avg_session_length,
    avg(num_search_events / num_recipe_views) avg_search_to_recipe, top_recipe_id
from day_sessions join leaders using (event_day) group by all order by event_day
"""

DAILY_EVENT_ROLLUP_NAMED = f"""
select days.*, recipe_name
from ({DAILY_EVENT_ROLLUP}) days join recipe on recipe_id = top_recipe_id order by event_day
"""

DAILY_TOP_RECIPES = f"""
with {_EVENTS_CTES},
counts as (
    select event_day, recipe_id, count(*) num_events
    from click_events where recipe_id is not null group by all
)
select event_day, recipe_id, recipe_name, num_events,
    (rank() over (partition by event_day order by num_events desc))::int day_rank,
    num_events / sum(num_events) over (partition by event_day) day_share
from counts left join recipe using (recipe_id) qualify day_rank <= 3
"""

DAILY_ROLLUP_INCREMENTAL = f"""
with {_EVENTS_CTES},
loads as (select event_day, max({week_start_sql("received_at")}) last_load from clicks group by all)
select event_day, count(*) num_events, count(distinct session_id) num_unique_sessions,
    count(*) filter (event = 'search') num_searches,
    count(*) filter (event = 'view_recipe') num_recipe_views, last_load
from click_events join loads using (event_day) group by all
"""

KEY_ACTION_ROLLUP = f"""
with {CLICKS_CTE}
select user_id, event_day event_date, event event_name, count(distinct event_id) actions,
    min(received_at) created_at
from clicks
where user_id is not null and event_day is not null
    and event in ('search', 'view_recipe', 'add_to_cart', 'checkout')
group by all
"""

_FUNNEL_STEP_TEMPLATE = """(
    select session_id, min(event_timestamp) reached from clicks join {after} using (session_id)
    where event = '{event}' and event_timestamp > {after}.reached group by session_id
)"""

SESSION_FUNNEL = f"""
with {CLICKS_CTE},
starts as (
    select session_id, min(event_day) start_day, timestamp '-infinity' reached
    from clicks where session_id is not null and event_day is not null group by session_id
),
searches as {_FUNNEL_STEP_TEMPLATE.format(after="starts", event="search")},
looks as {_FUNNEL_STEP_TEMPLATE.format(after="searches", event="view_recipe")},
carts as {_FUNNEL_STEP_TEMPLATE.format(after="looks", event="add_to_cart")},
checkouts as {_FUNNEL_STEP_TEMPLATE.format(after="carts", event="checkout")}
select start_day, count(*) sessions, count(searches.reached) searched, count(looks.reached) viewed,
    count(carts.reached) carted, count(checkouts.reached) checked_out
from starts left join searches using (session_id) left join looks using (session_id)
    left join carts using (session_id) left join checkouts using (session_id)
group by start_day
"""

INACTIVITY_VISITS = """
with moments as (
    select user_id, event_timestamp moment, count(distinct event_id) n from website_activity
    where user_id is not null and event_timestamp is not null group by all
),
pauses as (
    select *, moment - lag(moment) over (partition by user_id order by moment) pause from moments
),
numbered as (
    select *, count(*) filter (pause is null or pause > interval 30 minute)
        over (partition by user_id order by moment) visit
    from pauses
)
select user_id, visit::int visit_number, min(moment) visit_start, max(moment) visit_end,
    sum(n)::bigint num_events
from numbered group by all
"""

VISITOR_RETENTION = f"""
with {CLICKS_CTE},
visitors as (
    select user_id, list(distinct {week_start_sql("event_day")}) as weeks from clicks
    where user_id is not null and event_day is not null
        and event in ('search', 'view_recipe', 'add_to_cart', 'checkout')
    group by user_id
)
select list_min(weeks) first_week, count(*) cohort_size, n::int week_num,
    count(*) filter (list_contains(weeks, list_min(weeks) + 7 * n::int)) active_users
from visitors, range(9) numbers(n) group by all
"""

SEARCH_TERM_REPORT = f"""
with {CLICKS_CTE},
steps as (
    select distinct session_id, event_timestamp, event_id, event,
        trim(lower(payload ->> '$.query'), ' ') term
    from clicks
    where session_id is not null and event_day is not null and event in ('search', 'view_recipe')
)
select term, count(*) searches, count(distinct session_id) sessions,
    count(*) filter (next_event = 'view_recipe') followed_by_view
from (
    select *, lead(event) over (partition by session_id
        order by event_timestamp, event_id, event, term nulls last) next_event
    from steps
) where event = 'search' and term <> '' group by term
"""

VIEWED_NEXT_RECIPES = f"""
with {_TRANSITIONS_CTES}
select recipe_id,
    (row_number() over (partition by recipe_id order by moves desc, next_recipe_id))::int place,
    next_recipe_id, moves, move_share
from recipe_moves qualify place <= 3
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""scores_{step + 1} as materialized (
    select recipe_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + idle / n) score
    from scores_0
        left join (
            select next_recipe_id recipe_id, sum(score * move_share) received
            from scores_{step} join recipe_moves using (recipe_id) group by next_recipe_id
        ) using (recipe_id),
        (select coalesce(sum(score), 0) idle
        from scores_{step} anti join recipe_moves using (recipe_id))
)""" for step in range(20))

RECIPE_RANK = f"""
with {_TRANSITIONS_CTES},
scores_0 as materialized (
    select recipe_id, count(*) over () n, 1 / count(*) over () score
    from session_views group by recipe_id
),
{_PAGERANK_ITERATION_CTES}
select recipe_id, score from scores_20
"""

DELIVERY_HEALTH = """
select received_at::date received_day, count(*) deliveries,
    count(*) filter (arrival = 1) new_events, count(*) filter (arrival > 1) repeats,
    count(*) filter (delay > 3600) late, count(*) filter (delay < 0) future_dated,
    count(*) filter (event_timestamp is null) undated, max(delay) max_lag_seconds
from (
    select *, date_diff('microsecond', event_timestamp, received_at) / 1e6 delay,
        row_number() over (partition by event_id order by received_at) arrival
    from website_activity
) group by all
"""

PAYLOAD_KEY_PROFILE = f"""
with {CLICKS_CTE}
select entry.key payload_key,
    case entry.type when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean'
        when 'NULL' then 'null' when 'ARRAY' then 'array' when 'OBJECT' then 'object'
        else 'number' end value_type,
    count(*) deliveries, min(received_at)::date first_day, max(received_at)::date last_day
from clicks, json_each(payload) entry group by all
"""

CHECKOUT_RECIPE_SALES = f"""
with {CLICKS_CTE},
checkouts as (
    select distinct on (event_id) event_id, event_day, payload from clicks
    where event = 'checkout' and event_day is not null and json_type(payload, '$.items') = 'ARRAY'
    order by received_at, event_timestamp, event_details
),
items as (select event_id, event_day, unnest(payload -> '$.items[*]') item from checkouts),
lines as (
    select event_id, event_day, item ->> '$.recipe_id' recipe_id, item ->> '$.servings' servings
    from items
    where json_type(item, '$.recipe_id') = 'VARCHAR'
        and regexp_full_match((item -> '$.servings')::varchar, '[0-9]{{1,9}}')
)
select event_day, recipe_id, recipe_name, count(distinct event_id) checkouts,
    sum(servings::bigint)::bigint servings
from lines left join recipe using (recipe_id) group by event_day, recipe_id, recipe_name
"""

CLICK_IDENTITY_STITCHING = """
with clicks as (
    select session_id, event_timestamp, event_id, min(user_id) own from website_activity
    where session_id is not null and event_timestamp is not null group by all
),
neighbours as (
    select *, lead(own ignore nulls) over session later, lag(own ignore nulls) over session earlier
    from clicks window session as (partition by session_id order by event_timestamp, event_id)
)
select session_id, event_timestamp, event_id, coalesce(own, later, earlier) user_id,
    case when own is not null then 'own' when later is not null then 'next'
        when earlier is not null then 'previous' else 'anonymous' end basis
from neighbours
"""

SITE_EXPERIMENT_REPORT = f"""
with {CLICKS_CTE},
dated as (
    select *, payload ->> '$.variant' shown from clicks
    where session_id is not null and event_timestamp is not null
),
exposed as (
    select session_id, min(shown) arm, min(event_timestamp) since from dated
    where shown is not null group by session_id having count(distinct shown) = 1
),
arms as (
    select arm, goal, count(distinct e.session_id) sessions, count(distinct d.session_id) converted,
        converted / sessions rate
    from exposed e cross join (values ('view_recipe'), ('add_to_cart'), ('checkout')) goals(goal)
        left join dated d
        on d.session_id = e.session_id and event = goal and event_timestamp >= since
    group by arm, goal
),
compared as (
    select a.*, a.rate - c.rate lift, 1 / a.sessions + 1 / c.sessions smallness,
        (a.converted + c.converted) / (a.sessions + c.sessions) pooled
    from arms a left join arms c on a.goal = c.goal and c.arm = 'a' and a.arm <> 'a'
)
select arm as "variant", goal, sessions, converted, rate,
    lift / nullif(sqrt(pooled * (1 - pooled) * smallness), 0) z_score
from compared
"""
