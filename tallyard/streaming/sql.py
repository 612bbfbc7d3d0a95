"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from tallyard.plans.clicks.sql import CLICKS_CTE, EVENTS_AND_SESSIONS_CTES
from tallyard.plans.customers.sql import CURRENT_ADDRESSES
from tallyard.plans.delivery.sql import NETWORK_CTES
from tallyard.plans.engagement.sql import COHORTS_CTES
from tallyard.plans.snapshots.sql import ACCOUNTS_CTES

_ON_TIME_CTES = EVENTS_AND_SESSIONS_CTES.format(
    condition="received_at <= event_timestamp + interval 24 hour"
)

_EVENTS_CTES = f"""
{CLICKS_CTE}, {_ON_TIME_CTES},
session_views as (
    select distinct session_id, event_id, event_timestamp, recipe_id from click_events
    where event = 'view_recipe' and session_id is not null and recipe_id is not null
)"""

ON_TIME_EVENTS = f"with {_EVENTS_CTES} select * exclude (event_day) from click_events"

ON_TIME_SESSION_METRICS = f"with {_EVENTS_CTES} from day_sessions"

TRENDING_RECIPES = f"""
with {_EVENTS_CTES},
audiences as (
    select time_bucket(interval 6 hour, event_timestamp) - back * interval 6 hour window_start,
        recipe_id, count(distinct session_id) sessions
    from session_views, range(4) steps(back) group by all
)
select window_start,
    (row_number() over (partition by window_start order by sessions desc, recipe_id))::int place,
    recipe_id, sessions
from audiences qualify place <= 3
"""

SEARCH_ATTRIBUTION = f"""
with {_EVENTS_CTES}
select distinct on (v.session_id, v.event_id, v.event_timestamp, v.recipe_id)
    v.*, s.event_id search_event_id, s.event_timestamp search_timestamp
from session_views v left join click_events s
    on s.session_id = v.session_id and s.event = 'search'
    and s.event_timestamp between v.event_timestamp - interval 30 minute and v.event_timestamp
order by s.event_timestamp desc, s.event_id desc
"""

CURRENT_SUPPLIERS = f"""
with {NETWORK_CTES}
select latest.customer_id, address_id, supplier_id, miles
from ({CURRENT_ADDRESSES}) latest left join (from routes where choice = 1) using (address_id)
"""

RETENTION_CELLS = f"with {COHORTS_CTES} from retention_cells"

PLAN_PERIODS = f"""
with {ACCOUNTS_CTES},
decisive as (select distinct on (billable_id, updated_at) * from records order by billing_id desc),
starts as (
    from decisive qualify [plan] is distinct from
        lag([plan]) over (partition by billable_id order by updated_at)
)
select billable_id, updated_at valid_from,
    lead(updated_at) over (partition by billable_id order by updated_at) valid_to, plan
from starts
"""
