"""DuckDB SQL equivalents of the customer jobs."""

from tallyard.plans.delivery.sql import NETWORK_CTES

CURRENT_ADDRESSES = """
select distinct on (customer_id) customer_id, address_id,
    trim(lower(customer_city), ' ') customer_city, trim(lower(customer_state), ' ') customer_state,
    updated_at
from customer_address where customer_id is not null
order by updated_at desc nulls last, address_id desc
"""

CUSTOMER_PROFILE = f"""
with {NETWORK_CTES}
select customer_id, first_name || ' ' || last_name customer_name, supplier_id, miles supplier_miles,
    (select count(*) from customer_survey s where s.customer_id = c.customer_id and is_active)
        food_pref_count,
    (select count(distinct session_id) from website_activity where user_id = c.customer_id)
        sessions,
    (select max(event_timestamp) from website_activity where user_id = c.customer_id) last_seen
from customer_data c left join customer_routes using (customer_id)
"""

HOUSEHOLD_CLUSTERS = f"""
with recursive {NETWORK_CTES},
contacts as (
    select customer_id, [trim(lower(email), ' ')] contact from customer_data
    union
    select customer_id, [trim(lower(street), ' '), city, state]
    from homes join customer_data using (customer_id)
),
links as materialized (
    select a.customer_id here, b.customer_id there from contacts a join contacts b using (contact)
    where len(list_filter(contact, lambda part: part <> '')) = len(contact)
),
reachable(customer_id, origin) as (
    select customer_id, customer_id from customer_data
    union
    select there, origin from reachable join links on here = customer_id where origin < there
)
select customer_id, min(origin) household_id,
    count(*) over (partition by min(origin)) household_size
from reachable group by customer_id
"""
