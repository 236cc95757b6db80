-- Every stored row of the cart abandonment mart.
SELECT dt, * EXCLUDE (dt) FROM {{abandono_cidade}}
