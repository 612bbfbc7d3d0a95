"""DuckDB SQL equivalents of the order reports."""

# Cast prices via varchar so that 1.005 rounds as a decimal, not as its floating-point approximation.
TYPED_ORDERS = """
typed_orders as (
    select o_orderkey order_key, o_custkey customer_key, o_orderdate::date order_date,
        trim(lower(o_orderpriority), ' ') priority, o_orderpriority raw_priority,
        try_cast(o_totalprice::varchar as decimal(12,2)) price
    from orders where o_custkey is not null
)"""

_URGENT_LINES = """
urgent_lines as (
    select customer_key, order_key, l_partkey part_key, l_quantity quantity,
        try_cast(l_extendedprice::varchar as decimal(12,2)) spent
    from typed_orders join lineitem on l_orderkey = order_key where priority = '1-urgent'
)"""

_PART_SLOTS = ", ".join(
    f"any_value({value}) filter (place = {n}) part_{n}_{name}"
    for n in (1, 2, 3)
    for name, value in (
        ("key", "part_key"),
        ("quantity", "quantity"),
        ("total_spent", "spent"),
    )
)

_URGENT_ORDER_REPORT = f"""
with {TYPED_ORDERS}, {_URGENT_LINES},
chosen as (
    select customer_key, max(order_date) last_order_date, sum(price)::decimal(22,2) total_spent,
        string_agg(order_key, ',' order by place) order_numbers
    from (
        select *, row_number() over (
            partition by customer_key order by {{by_price}} nulls last, order_key) place
        from typed_orders where priority = '1-urgent'
    ) where place <= 3 group by customer_key
),
slots as (
    select customer_key, {_PART_SLOTS}
    from (
        select *, row_number() over (partition by customer_key
            order by spent desc nulls last, order_key, part_key nulls last, quantity nulls last
        ) place
        from urgent_lines
    ) group by customer_key
)
select * from chosen join slots using (customer_key)
where customer_key in (
    select c_custkey from customer where trim(lower(c_mktsegment), ' ') = 'automobile')
order by last_order_date desc nulls last, customer_key limit 100
"""

URGENT_ORDER_REPORT = _URGENT_ORDER_REPORT.format(by_price="price desc")

URGENT_ORDER_REPORT_TEXT_ORDER = _URGENT_ORDER_REPORT.format(by_price="price::varchar")

URGENT_ORDER_DIFFERENCES = f"""
with {TYPED_ORDERS},
placed as (
    select *,
        row_number() over (partition by customer_key order by price desc nulls last, order_key) a,
        row_number() over (partition by customer_key order by price::varchar, order_key) b
    from typed_orders join customer on c_custkey = customer_key
    where priority = '1-urgent' and trim(lower(c_mktsegment), ' ') = 'automobile'
)
select customer_key, (sum(price) filter (a <= 3))::decimal(22,2) total_spent,
    string_agg(order_key, ',' order by a) filter (a <= 3) order_numbers,
    (sum(price) filter (b <= 3))::decimal(22,2) text_total,
    string_agg(order_key, ',' order by b) filter (b <= 3) text_orders,
    total_spent - text_total understated_by
from placed group by customer_key having understated_by <> 0
"""

TOP_ORDERS_SUMMARY = f"""
with {TYPED_ORDERS}
select customer_key, priority, count(*) order_count,
    (sum(price) filter (place <= 3))::decimal(22,2) total_spent,
    string_agg(order_key, ',' order by place) filter (place <= 3) order_numbers,
    max(order_date) filter (place <= 3) last_order_date
from (
    select *, row_number() over (
        partition by customer_key, priority order by price desc nulls last, order_key) place
    from typed_orders
) group by customer_key, priority
"""

TOP_PARTS_WIDE = f"""
with {TYPED_ORDERS}, {_URGENT_LINES},
spending as (
    select customer_key, part_key, sum(quantity) quantity, sum(spent)::decimal(22,2) spent
    from urgent_lines where part_key is not null group by all
)
select customer_key, {_PART_SLOTS}
from (
    select *, row_number() over (
        partition by customer_key order by spent desc nulls last, part_key) place
    from spending
) group by customer_key
"""

ORDER_COHORT_RETENTION = f"""
with {TYPED_ORDERS},
cohorts as (
    select customer_key, trim(lower(c_mktsegment), ' ') segment,
        date_trunc('month', min(order_date))::date cohort_month
    from typed_orders join customer on c_custkey = customer_key
    where order_date is not null group by all
),
sized as (select *, count(*) over (partition by segment, cohort_month) cohort_size from cohorts)
select segment, cohort_month, date_diff('month', cohort_month, order_date)::int month_num,
    cohort_size, count(distinct customer_key) buyers, sum(price)::decimal(22,2) revenue
from sized join typed_orders using (customer_key) where order_date is not null group by all
"""
