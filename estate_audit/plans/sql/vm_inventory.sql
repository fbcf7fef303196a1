WITH vms AS (
    SELECT *, coalesce(lscpu_total_threads, total_number_of_cores) AS guest_threads,
           raw_data <> '' AS has_blob
    FROM virtual_devices
    LEFT JOIN blob_maps ON blob_source = 'virtual_devices' AND blob_no = record_no
)
SELECT record_no, physical_host AS physical_device, device_name AS virtual_device,
       virtualization_type, model, capped,
       if(has_blob AND coalesce(device_model, '') = '',
          texts['device_model'], device_model) AS device_model,
       if(has_blob AND coalesce(device_manufacturer, '') = '',
          texts['device_manufacturer'], device_manufacturer) AS device_manufacturer,
       if(has_blob AND coalesce(lscpu_hypervisor, '') = '',
          texts['lscpu_hypervisor'], lscpu_hypervisor) AS lscpu_hypervisor,
       if(has_blob AND coalesce(hyper_threading, '') = '',
          texts['hyper_threading'], hyper_threading) AS hyper_threading,
       operating_system_type,
       if(has_blob AND coalesce(operating_system_release, '') = '',
          texts['operating_system_release'], operating_system_release) AS operating_system_release,
       cpu_model,
       if(has_blob AND coalesce(cpu_speed, '') = '', texts['cpu_speed'], cpu_speed) AS cpu_speed,
       if(has_blob AND coalesce(lscpu_cores_per_socket, 0) = 0,
          wholes['lscpu_cores_per_socket'], lscpu_cores_per_socket) AS lscpu_cores_per_socket,
       if(has_blob AND coalesce(lscpu_threads_per_core, 0) = 0,
          wholes['lscpu_threads_per_core'], lscpu_threads_per_core) AS lscpu_threads_per_core,
       if(has_blob AND coalesce(guest_threads, 0) = 0,
          wholes['lscpu_total_threads'], guest_threads) AS lscpu_total_threads,
       coalesce(number_of_virtual_processors, total_number_of_processors) AS number_of_virtual_processors,
       oracle_core_factor,
       coalesce(number_of_virtual_threads, total_number_of_threads) AS number_of_virtual_threads,
       if(has_blob AND coalesce(cpu_threads, 0) = 0, wholes['cpu_threads'], cpu_threads) AS cpu_threads,
       if(has_blob AND coalesce(siblings, 0) = 0, wholes['siblings'], siblings) AS siblings
FROM vms
