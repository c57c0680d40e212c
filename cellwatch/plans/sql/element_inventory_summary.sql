-- Equipment counts by type, subtype, vendor and version.
SELECT element_type, element_subtype, upper(trim(vendor)) AS vendor, software_version, count(*) AS elements,
       count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active, sum(capacity_rating) AS total_capacity
FROM network_element GROUP BY 1, 2, 3, 4
