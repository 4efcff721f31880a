FROM contract_info c
WHERE NOT EXISTS (
    FROM contract_info earlier
    WHERE earlier.contract_id < c.contract_id AND earlier.power_price_area = c.power_price_area
      AND earlier.prod = c.prod AND earlier.dlvrystart = c.dlvrystart
)
