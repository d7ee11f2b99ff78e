-- uses: recon_ad_to_l2, recon_l2_to_l1, recon_tab_partition, recon_revenue_sources
-- uses: recon_case_unique, recon_tat_unique, recon_taxonomy
SELECT *, findings = 0 AS passed
FROM (
    SELECT 'recon_ad_to_l2' AS check_name, count(*) AS findings FROM recon_ad_to_l2 WHERE NOT ok
    UNION ALL SELECT 'recon_l2_to_l1', count(*) FROM recon_l2_to_l1 WHERE NOT ok
    UNION ALL SELECT 'recon_tab_partition', count(*) FROM recon_tab_partition WHERE NOT ok
    UNION ALL SELECT 'recon_revenue_sources', count(*) FROM recon_revenue_sources WHERE NOT ok
    UNION ALL SELECT 'recon_case_unique', count(*) FROM recon_case_unique
    UNION ALL SELECT 'recon_tat_unique', count(*) FROM recon_tat_unique
    UNION ALL SELECT 'recon_taxonomy', count(*) FROM recon_taxonomy WHERE verdict <> 'ok'
)
