SELECT device_name AS cluster_name,
       coalesce(nullif(number_of_cluster_members, 0), wholes['NumHosts']) AS number_of_hosts,
       total_number_of_processors,
       coalesce(nullif(total_number_of_cores, 0), wholes['NumCpuCores']) AS total_number_of_cores,
       coalesce(nullif(total_number_of_threads, 0), wholes['NumCpuThreads']) AS total_number_of_threads,
       texts['VI SDK Server'] AS visdk_server,
       texts['InstanceUUID'] AS instance_uuid,
       texts['AdmissionControlEnabled'] AS admission_control_enabled,
       wholes['Num Vmotions'] AS num_vmotions,
       texts['HA Enabled'] AS ha_enabled,
       texts['DRS enabled'] AS drs_enabled,
       texts['OverallStatus'] AS overall_status,
       texts['Config status'] AS config_status,
       wholes['FailoverLevel'] AS failover_level
FROM virtualization_clusters
LEFT JOIN blob_maps ON blob_source = 'virtualization_clusters' AND blob_no = record_no
QUALIFY record_no = min(record_no) OVER (PARTITION BY device_name)
