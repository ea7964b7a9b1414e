-- Shipment fact: weekday of the order, weekend flag, carrier group.
SELECT CAST(strftime(order_dt, '%Y%m%d') AS INTEGER) AS date_id, shipment_id,
       order_dt AS order_date, order_id AS transaction_id, carrier,
       CASE WHEN carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART')
            THEN 'Domestic' ELSE 'International' END AS carrier_group,
       dayname(order_dt) AS order_day_name,
       CASE WHEN dayname(order_dt) IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend
FROM silver_order_shipments
