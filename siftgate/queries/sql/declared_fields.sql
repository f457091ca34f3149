SELECT * FROM (VALUES
    ('order_id', ['string']), ('customer_id', ['string']), ('order_ts', ['string']), ('region', ['string']),
    ('product_id', ['string']), ('quantity', ['integer']), ('unit_price', ['integer', 'float']),
    ('discount_amount', ['integer', 'float']), ('status', ['string'])
) AS declared (field_name, fitting_kinds)
