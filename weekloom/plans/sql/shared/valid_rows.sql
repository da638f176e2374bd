-- uses: checked_sales
SELECT
    struct_pack(region_seg1, product_seg1, product_seg2, region_seg2, region_seg3, product_seg3) AS s,
    struct_pack(region_seg1, product_seg2, region_seg2, region_seg3) AS a,
    struct_pack(region_seg1, product_seg2, region_seg3) AS g,
    w.*,
    quantity AS qty,
    message_id,
    sent_at
FROM checked_sales
WHERE w IS NOT NULL AND quantity IS NOT NULL
