"""DuckDB SQL versions of the delivery jobs, using all-pairs distances instead of a spatial grid."""

from tallyard.plans.clicks.sql import CLICKS_CTE

# Haversine distance in miles between rows of the tables aliased a and b.
HAVERSINE_MILES = """(case when a.lon + b.lon is not null then asin(sqrt(least(1,
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
))) * (2 * 6371008.8::double) / 1609 end)"""

_IMPACTED_AREA_VALUES = """(values ('concord', 'ky'), ('georgetown', 'ky'), ('ashland', 'ky'), ('oakland', 'ca'),
    ('pleasant hill', 'ca'), ('arlington', 'tx'), ('brownsville', 'tx')) areas(city, state)"""

NETWORK_CTES = f"""
entries as (
    select city_id, trim(lower(city_name), ' ') city, trim(lower(state_abbr), ' ') state,
        isfinite(geo_location.lon) and isfinite(geo_location.lat) has_point,
        if(has_point, geo_location.lon, null) lon, if(has_point, geo_location.lat, null) lat
    from us_cities
),
places as (
    select distinct on (city, state) * from entries where has_point order by city_id
),
homes as (
    select *, trim(lower(customer_city), ' ') city, trim(lower(customer_state), ' ') state
    from customer_address
),
shops as (
    select *, trim(lower(supplier_city), ' ') city, trim(lower(supplier_state), ' ') state
    from supplier_info
),
located_homes as (select * from homes join places using (city, state)),
located_shops as (select * from shops join places using (city, state)),
routes as (
    select address_id, customer_id, supplier_id, {HAVERSINE_MILES} miles,
        (row_number() over (partition by address_id order by miles, supplier_id))::int choice
    from located_homes a, located_shops b
),
customer_routes as (
    select distinct on (customer_id) * from routes order by miles, supplier_id
)"""

NEAREST_SUPPLIER = f"""
with {NETWORK_CTES}
select customer_id, first_name, last_name, email, supplier_id, supplier_name,
    {HAVERSINE_MILES} shipping_distance_miles
from (from customer_data join homes using (customer_id) join entries using (city, state)) a,
    (from shops join entries using (city, state)) b
qualify shipping_distance_miles
    is not distinct from min(shipping_distance_miles) over (partition by customer_id)
order by last_name nulls last, first_name nulls last
"""

IMPACTED_CUSTOMERS = f"""
with {NETWORK_CTES},
impacted as (select * from entries join {_IMPACTED_AREA_VALUES} using (city, state)),
legs as (
    select a.city_id, b.city hub, round({HAVERSINE_MILES})::bigint miles
    from impacted a, entries b where b.city || '/' || b.state in ('chicago/il', 'gary/in')
),
answers as (select customer_id, count(*) answers from customer_survey where is_active group by all)
select first_name || ' ' || last_name customer_name, city customer_city, state customer_state,
    answers food_pref_count, c.miles chicago_dist_miles, g.miles gary_dist_miles
from homes join impacted using (city, state)
    join customer_data using (customer_id) join answers using (customer_id)
    join legs c on c.city_id = impacted.city_id and c.hub = 'chicago'
    join legs g on g.city_id = impacted.city_id and g.hub = 'gary'
order by 1 nulls last
"""

GEOCODE_ADDRESSES = f"""
with {NETWORK_CTES},
listed as (select city, state, count(*) n from entries group by all)
select address_id, customer_id,
    case when city_id is not null then 'located' when n > 0 then 'no_point' else 'unmatched' end
        status,
    coalesce(n, 0) candidates, city_id, lon, lat
from homes left join listed using (city, state) left join places using (city, state)
"""

HUB_DISTANCES = f"""
with {NETWORK_CTES},
measured as (
    select address_id, customer_id,
        (select {HAVERSINE_MILES} from places b where b.city = 'chicago' and b.state = 'il') chicago_miles,
        (select {HAVERSINE_MILES} from places b where b.city = 'gary' and b.state = 'in') gary_miles
    from located_homes a
)
select *, case least(chicago_miles, gary_miles)
    when chicago_miles then 'chicago' when gary_miles then 'gary' end nearer_hub
from measured
"""

CUSTOMERS_NEAR_IMPACTED_AREAS = f"""
with {NETWORK_CTES}
select distinct on (customer_id)
    customer_id, address_id, b.city area_city, b.state area_state, {HAVERSINE_MILES} miles
from located_homes a, (from places join {_IMPACTED_AREA_VALUES} using (city, state)) b
where customer_id is not null and miles <= 50
order by miles, address_id, b.city_id
"""

AMBIGUOUS_PLACES = f"""
with {NETWORK_CTES},
repeated as (
    select city, state, count(distinct a.city_id) entries,
        max({HAVERSINE_MILES}) filter (a.city_id <> b.city_id) spread_miles
    from entries a join entries b using (city, state) group by all having count(*) > 1
)
select city city_name, state state_abbr, entries, spread_miles, count(address_id) addresses,
    count(address_id) * (entries - 1) surplus_rows
from repeated left join homes using (city, state) group by city, state, entries, spread_miles
"""

BACKUP_SUPPLIERS = f"""
with {NETWORK_CTES}
select address_id, choice, customer_id, supplier_id, miles from routes where choice <= 3
"""

SUPPLIER_CATCHMENTS = f"""
with {NETWORK_CTES}
select supplier_id, supplier_name, count(address_id) addresses,
    count(distinct customer_id) customers,
    avg(miles) mean_miles, median(miles) median_miles, max(miles) max_miles
from located_shops left join (from routes where choice = 1) using (supplier_id) group by all
"""

SUPPLIER_RADIUS_COVERAGE = f"""
with {NETWORK_CTES},
reach as (
    select address_id, min(miles) miles, count(*) filter (miles <= 250) in_range
    from routes group by all
)
select state customer_state, count(*) addresses, count(*) filter (miles <= 50) within_50,
    count(*) filter (miles <= 100) within_100, count(*) filter (miles <= 250) within_250,
    count(*) filter (in_range = 1) single_supplier
from located_homes left join reach using (address_id) group by state
"""

SUPPLIER_OUTAGE_IMPACT = f"""
with {NETWORK_CTES}
select own.supplier_id, other.supplier_id fallback_supplier_id, count(*) addresses,
    sum(other.miles - own.miles) extra_miles
from routes own join routes other using (address_id)
where own.choice = 1 and other.choice = 2 group by all
"""

SUPPLIER_TOP_RECIPES = f"""
with {NETWORK_CTES}, {CLICKS_CTE},
audiences as (
    select supplier_id, recipe_id, count(distinct user_id) viewers
    from clicks join customer_routes on user_id = customer_id
    where event = 'view_recipe' and recipe_id is not null group by all
)
select supplier_id,
    (row_number() over (partition by supplier_id order by viewers desc, recipe_id))::int place,
    recipe_id, viewers
from audiences qualify place <= 3
"""

DELIVERY_ZONES = f"""
with recursive {NETWORK_CTES},
inhabited as (select city_id, lon, lat, count(*) addresses from located_homes group by all),
hops as materialized (
    select a.city_id here, b.city_id there from inhabited a, inhabited b where {HAVERSINE_MILES} <= 15
),
reachable(city_id, origin) as (
    select city_id, city_id from inhabited
    union
    select there, origin from reachable join hops on here = city_id where origin < there
)
select city_id, addresses, zone_id, count(*) over zones zone_places,
    (sum(addresses) over zones)::bigint zone_addresses
from inhabited
    join (select city_id, min(origin) zone_id from reachable group by all) using (city_id)
window zones as (partition by zone_id)
"""
