-- Media-plan dimension: renamed placements, source tag, insert time and a dense id in full-row order.
SELECT 'MEDIA_VENDOR' AS record_source,
       media_id AS src_media_id, campaign AS src_campaign, dcm_campaign_name, publisher AS src_publisher,
       placement_name AS src_placement_name, placement_description AS src_placement_description,
       placement_group AS src_placement_group, tactic AS src_tactic, audience AS src_audience,
       ad_type AS src_ad_type, placement_type AS src_placement_type, creative_id AS src_creative_id,
       inventory_location AS src_inventory_location, ad_server AS src_ad_server,
       ad_unit_size AS src_ad_unit_size, pricing_type AS src_pricing_type,
       flight_start_date AS src_flight_start_date, flight_end_date AS src_flight_end_date,
       impressions AS src_impressions, includes_rich_media AS src_includes_rich_media,
       primary_contact AS src_primary_contact, source AS src_source_entry, creation_date, direct_feed,
       TIMESTAMP '2025-01-06 00:00:00' AS insert_date,
       9999999 + row_number() OVER (ORDER BY
           media_id NULLS FIRST, campaign NULLS FIRST, dcm_campaign_name NULLS FIRST, publisher NULLS FIRST,
           placement_name NULLS FIRST, placement_description NULLS FIRST, placement_group NULLS FIRST,
           tactic NULLS FIRST, audience NULLS FIRST, ad_type NULLS FIRST, placement_type NULLS FIRST,
           creative_id NULLS FIRST, inventory_location NULLS FIRST, ad_server NULLS FIRST,
           ad_unit_size NULLS FIRST, pricing_type NULLS FIRST, flight_start_date NULLS FIRST,
           flight_end_date NULLS FIRST, impressions NULLS FIRST, includes_rich_media NULLS FIRST,
           primary_contact NULLS FIRST, source NULLS FIRST, creation_date NULLS FIRST, direct_feed NULLS FIRST
       ) AS media_plan_id
FROM media_plan
