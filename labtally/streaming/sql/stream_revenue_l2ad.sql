-- uses: bu_revenue_l2ad
SELECT * FROM bu_revenue_l2ad
