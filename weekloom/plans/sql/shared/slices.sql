SELECT *, struct_pack(region_seg1, product_seg2, region_seg2, region_seg3) AS chosen FROM export_slices
