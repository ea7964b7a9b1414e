-- Products whose category differs from their brand's category.
SELECT p.product_id, p.brand_code, p.category_code AS product_category_code,
       b.category_code AS brand_category_code
FROM silver_products_rows p JOIN silver_brands_rows b ON p.brand_code = b.brand_code
WHERE p.brand_code IS NOT NULL AND p.category_code IS DISTINCT FROM b.category_code
