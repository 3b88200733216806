SELECT
    row_ord,
    (kunnr).$cell.$repaired.$key AS customer,
    if(regexp_full_match(customer, '\d{1,10}'), lpad(customer, 10, '0'), customer)
        AS customer_padded,
    (so).$cell.$repaired AS so_repaired,
    (tax_number1).$cell.$repaired AS tax_repaired
FROM master_rows
