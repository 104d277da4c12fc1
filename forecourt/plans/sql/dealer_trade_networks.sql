-- uses: clean_listings, dealer_transfers
WITH RECURSIVE links AS (
    SELECT FromDealer AS a, ToDealer AS b FROM dealer_transfers WHERE Vehicles >= 3
    UNION
    SELECT ToDealer, FromDealer FROM dealer_transfers WHERE Vehicles >= 3
), reached (dealerId, other) AS (
    SELECT dealerId, dealerId FROM clean_listings WHERE dealerId IS NOT NULL
    UNION
    SELECT dealerId, b FROM reached JOIN links ON other = a
)
SELECT dealerId, min(other) AS network_id, count(*) AS network_size FROM reached GROUP BY dealerId
