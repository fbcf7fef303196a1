SELECT NULL::VARCHAR AS physical_device, device_name AS virtual_device, virtualization_type, model,
       capped, NULL::VARCHAR AS device_model, NULL::VARCHAR AS device_manufacturer,
       NULL::VARCHAR AS lscpu_hypervisor, NULL::VARCHAR AS hyper_threading, operating_system_type,
       NULL::VARCHAR AS operating_system_release, cpu_model, NULL::VARCHAR AS cpu_speed,
       NULL::BIGINT AS lscpu_cores_per_socket, NULL::BIGINT AS lscpu_threads_per_core,
       total_number_of_cores AS lscpu_total_threads,
       total_number_of_processors AS number_of_virtual_processors, oracle_core_factor, options
FROM all_devices JOIN device_options USING (device_name)
