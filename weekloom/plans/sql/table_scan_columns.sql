SELECT idx, region_seg1, product_seg2, product_seg3 FROM plan_records
