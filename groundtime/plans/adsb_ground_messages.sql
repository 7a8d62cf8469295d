-- ADS-B ground messages with address and whole epoch seconds read by character position.
SELECT unnamed_0 AS row_id, FRN80TATargetAddress AS HexCode,
       CAST(epoch(try_strptime(substr(FRN73TMRPDateTimeOfMessageRec, 8, 4) || '-' ||
            lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                 substr(FRN73TMRPDateTimeOfMessageRec, 4, 3)) AS VARCHAR), 2, '0') || '-' ||
            substr(FRN73TMRPDateTimeOfMessageRec, 1, 2) || ' ' ||
            substr(FRN73TMRPDateTimeOfMessageRec, 13, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS UnixTime
FROM adsb_messages
WHERE FRN140GHGeometricHeight IS NULL AND FRN145FLFlightLevel IS NULL
