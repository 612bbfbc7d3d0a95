"""DuckDB SQL equivalents of the preference and recipe jobs."""

from tallyard.plans.clicks.sql import CLICKS_CTE
from tallyard.plans.delivery.sql import NETWORK_CTES

_TAGS_CTES = """
preferences as (
    select distinct customer_id, trim(lower(tag_property), ' ') tag
    from customer_survey join recipe_tags using (tag_id)
    where is_active and customer_id is not null and tag <> ''
),
mentions as (
    select recipe_id, recipe_name, trim(replace(element, '"', ''), ' ') recipe_tag
    from (select *, unnest(tag_list) element from recipe) where element is not null
),
carried as (
    select distinct recipe_id, recipe_name, lower(recipe_tag) tag from mentions where tag <> ''
)"""

SUGGEST_RECIPES = f"""
with {NETWORK_CTES}, {_TAGS_CTES},
answers as (
    select customer_id, email, first_name,
        list(trim(lower(tag_property), ' ') order by tag_property nulls last) tags
    from customer_data join homes using (customer_id) join entries using (city, state)
        join customer_survey using (customer_id) join recipe_tags using (tag_id)
    where is_active group by all
)
select customer_id, email, first_name, tags[1] food_pref_1, tags[2] food_pref_2,
    tags[3] food_pref_3, max(recipe_name) suggested_recipe
from answers join mentions on recipe_tag = tags[1] group by all order by email nulls last
"""

MAILING_EXCLUSION_AUDIT = f"""
with {NETWORK_CTES}
select case
        when customer_id in (select customer_id from ({SUGGEST_RECIPES})) then 'mailed'
        when not exists (from homes where customer_id = c.customer_id) then 'no_address'
        when not exists (
            from homes join entries using (city, state) where customer_id = c.customer_id
        ) then 'unlisted_place'
        when not exists (
            from customer_survey join recipe_tags using (tag_id)
            where is_active and customer_id = c.customer_id
        ) then 'no_preference'
        else 'no_recipe' end outcome,
    count(*) customers
from customer_data c group by outcome
"""

CUSTOMER_PREFERENCES_WIDE = f"""
with {_TAGS_CTES}
select customer_id, len(tags) pref_count, tags[1] food_pref_1, tags[2] food_pref_2,
    tags[3] food_pref_3, array_to_string(tags, ',') all_prefs
from (select customer_id, list(tag order by tag) tags from preferences group by all)
"""

RECIPE_TAG_INDEX = f"""
with {_TAGS_CTES}
select recipe_tag, count(*) mentions, count(distinct recipe_id) recipes,
    max(recipe_name) recipe_name,
    first(recipe_id order by recipe_name desc nulls last, recipe_id) recipe_id
from mentions group by recipe_tag
"""

BEST_MATCHING_RECIPES = f"""
with {_TAGS_CTES},
shown as (from preferences qualify row_number() over (partition by customer_id order by tag) <= 3)
select distinct on (customer_id) customer_id, recipe_id, recipe_name, count(*)::int matched_prefs
from shown join carried using (tag) group by customer_id, recipe_id, recipe_name
order by matched_prefs desc, recipe_name desc nulls last, recipe_id
"""

TAG_DEMAND_SUPPLY = f"""
with {_TAGS_CTES}
select tag, count(customer_id) customers, count(recipe_id) recipes,
    customers / nullif(recipes, 0) customers_per_recipe
from (from preferences union all by name from carried) group by tag
"""

PREFERENCE_VIEW_MATCH = f"""
with {_TAGS_CTES}, {CLICKS_CTE},
viewed as (
    select user_id customer_id, list(distinct tag) tags
    from clicks join recipe using (recipe_id) left join carried using (recipe_id)
    where event = 'view_recipe' group by all
)
select tag, count(*) customers, count(tags) viewers,
    count(*) filter (list_contains(tags, tag)) matching_viewers,
    matching_viewers / nullif(viewers, 0) match_rate
from preferences left join viewed using (customer_id) group by tag
"""

FREQUENT_PREFERENCE_SETS = f"""
with recursive {_TAGS_CTES},
everyone as (select count(distinct customer_id) n from preferences),
singles as (select tag, list(customer_id) fans, n from preferences, everyone group by all),
shared(tags, fans, n, chance) as (
    select [tag], fans, n, len(fans) / n from singles
    union all
    select list_append(tags, tag), list_intersect(shared.fans, singles.fans) both_fans, shared.n,
        chance * len(singles.fans) / shared.n
    from shared join singles on tag > tags[-1]
    where len(both_fans) >= 5 and len(both_fans) * 1000 >= shared.n
)
select tags, len(tags)::int set_size, len(fans) customers, len(fans) / n / chance lift
from shared where len(tags) > 1
"""
