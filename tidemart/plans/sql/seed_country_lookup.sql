SELECT country, region, sub_region, iso_code FROM country_regions
